from dayfold.llm.page_language import identify_languages, page_languages


def test_pages_agree_with_the_language_in_their_path(spark, mid_dir):
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{mid_dir}/pages.parquet").select("page_id", "url").collect()}
    rows = page_languages(spark, mid_dir).collect()
    assert len(rows) == len(urls)
    told = [(r["language"], urls[r["page_id"]].split("/")[3]) for r in rows if urls[r["page_id"]]]
    told = [(a, b) for a, b in told if b in ("en", "de", "fr", "es")]
    assert sum(a == b for a, b in told) >= 0.97 * len(told)


def test_missing_evidence(spark):
    # Made-up pages and example texts.
    texts = spark.createDataFrame([("the cat and the dog " * 20, "en"), ("der hund und die katze " * 20, "de"), (None, "de")],
                                  "text string, lang string")
    rows = [(1, "http://a.example.de/", "<html lang='de'><p>der hund und die katze</p>"), (2, None, "<p>the cat and the dog"),
            (3, "http://a.example.de/x", None), (4, None, None), (4, None, None), (5, "nonsense", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = identify_languages(pages, texts).collect()
    assert len(found) == len(rows)
    language = {r["page_id"]: r["language"] for r in found}
    assert (language[1], language[2], language[3]) == ("de", "en", "de")
    assert identify_languages(pages.limit(0), texts).count() == 0
    assert {r["language"] for r in identify_languages(pages, texts.limit(0)).collect()} == {None}


def test_a_page_is_no_evidence_for_itself(spark):
    # Made-up pages: one unclear page alone on its host, or beside clear ones.
    texts = spark.createDataFrame([("the cat and the dog " * 20, "en"), ("der hund und die katze " * 20, "de")], "text string, lang string")
    clear = [(i, f"http://www.site.example/{i}", "der hund und die katze " * 5) for i in range(10, 30)]
    def found(page, others):
        rows = identify_languages(spark.createDataFrame([page, *others], "page_id long, url string, html string"), texts).collect()
        return next((r["language"], r["probability"]) for r in rows if r["page_id"] == page[0])
    alone, nowhere = found((1, "http://lone.example/", "the"), []), found((1, None, "the"), [])
    assert alone == nowhere
    assert found((1, "http://www.site.example/", "zzz"), clear)[0] == "de"
    long = found((1, "http://www.site.example/", "the cat and the dog " * 50_000), clear)
    assert long[0] == "en" and long[1] > 0.99
