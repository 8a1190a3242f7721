"""Routing of invoice lines to the clean table and to quarantine."""

from dayfold.plans.lines import invoice_line_validation
from dayfold.sources.tables import Tables, table_path


def test_each_table_is_written_even_without_lines(spark, small_dir, tmp_path):
    folder, out = str(tmp_path / "warehouse"), str(tmp_path / "out")
    lines = Tables(spark, small_dir).invoice_lines().filter(
        "ItemKey IS NOT NULL AND SalesRepKey IS NOT NULL AND InvoiceAmount > 0 AND CurrencyCode = 'USD' AND InvoiceDate IS NOT NULL")
    lines.write.parquet(table_path(folder, "invoice_lines"))
    assert invoice_line_validation(spark, folder, out).count() == lines.count() > 0
    clean, quarantine = (spark.read.parquet(f"{out}/route={route}") for route in ("clean", "quarantine"))
    assert clean.count() == lines.count()
    assert quarantine.count() == 0
    assert clean.columns == quarantine.columns == [*lines.columns, "reason"]
