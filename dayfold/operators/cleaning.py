"""Cleaning rules for raw invoice lines.

The source delivers lines loaded more than once and later corrected
versions of a line, so the current version of each line is chosen first;
the loading rules then apply to that version only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayfold.operators.lookup import broadcast_if_small

# The currencies whose lines are accepted for demand, compared exactly (case
# and white space matter).
ACCEPTED_CURRENCIES = ("USD", "EUR", "INR", "THB")

# Columns the cleaned lines carry on; free text and invoice identifiers are
# left behind before the shuffle that picks each line's latest version.
CLEAN_COLUMNS = ("InvoiceLineKey", "LoadedAt", "CustomerKey", "ItemKey", "SalesRepKey",
                 "InvoiceDate", "CurrencyCode", "InvoiceAmount", "Quantity")

# Loading rules in the order they are checked, with the reason recorded for
# a line that breaks the rule.
RULE_REASONS = ("missing_item", "missing_sales_rep", "zero_amount", "currency",
                "missing_date")


# Types whose values an aggregate can update in place.
FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def latest_versions(lines: DataFrame, key: str = "InvoiceLineKey",
                    version: str = "LoadedAt") -> DataFrame:
    """Keep, for each line key, its row with the latest load time.

    Rows equal in key and load time are copies of one load, so any one of
    them stands for the line. This is an aggregate rather than a window:
    each task first reduces its rows to one per key, so even a key (or a
    batch of copies) holding a large share of all rows reaches the shuffle
    as one row per task. Columns of fixed width are picked one by one, which
    Spark can do by hashing; with text among them whole rows are picked, after
    a sort.
    """
    others = [c for c in lines.columns if c not in (key, version)]
    if all(isinstance(lines.schema[c].dataType, FIXED_WIDTH) for c in others):
        return lines.groupBy(key).agg(
            F.max(version).alias(version),
            *[F.max_by(c, version).alias(c) for c in others]).select(*lines.columns)
    packed = F.struct(F.col(version).alias(version), *[F.col(c) for c in others])
    latest = lines.groupBy(key).agg(F.max_by(packed, F.col(version)).alias("_row"))
    return latest.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c)
                           for c in lines.columns])


def drop_missing_keys(df: DataFrame, cols: Sequence[str] = ("ItemKey", "SalesRepKey")) -> DataFrame:
    """Drop lines with a null in any of ``cols``."""
    return df.na.drop(subset=list(cols))


def not_zero(col: Column) -> Column:
    """True unless the value equals 0 (or -0.0); null passes."""
    return ~F.coalesce(col == F.lit(0.0), F.lit(False))


def drop_zero_amount(df: DataFrame, col: str = "InvoiceAmount") -> DataFrame:
    """Drop lines whose amount is exactly zero; null and negative amounts stay."""
    return df.filter(not_zero(F.col(col)))


def select_items(df: DataFrame, items: Sequence[int], col: str = "ItemKey") -> DataFrame:
    """Keep the lines of the listed items; a null key never matches."""
    return df.filter(F.col(col).isin(list(items)))


def accepted_currency(col: Column, codes: Sequence[str] = ACCEPTED_CURRENCIES) -> Column:
    return F.coalesce(col.isin(list(codes)), F.lit(False))


def keep_currencies(df: DataFrame, codes: Sequence[str] = ACCEPTED_CURRENCIES,
                    col: str = "CurrencyCode") -> DataFrame:
    """Keep lines whose currency code equals one of ``codes`` exactly."""
    return df.filter(accepted_currency(F.col(col), codes))


def convert_currency(df: DataFrame, rates: DataFrame, target: str = "USD",
                     codes: Sequence[str] = ACCEPTED_CURRENCIES,
                     amount_col: str = "InvoiceAmount",
                     out_col: str = "AmountUsd") -> DataFrame:
    """Convert amounts to ``target`` with the rate table and relabel the currency.

    Adds ``out_col`` (amount times the rate of its code; null amounts stay
    null) and ``OriginalCurrency``, and sets ``CurrencyCode`` to ``target``.
    The rate table is cut to the accepted codes, unique by code, so its
    broadcast is bounded by the number of codes.
    """
    usable = rates.filter(F.col("CurrencyCode").isin(list(codes))).select(
        F.col("CurrencyCode").alias("_rate_code"), F.col("RateToUsd").alias("_rate"))
    usable = broadcast_if_small(usable, max_rows=len(codes))
    joined = df.join(usable, df["CurrencyCode"] == usable["_rate_code"], "left")
    return (joined
            .withColumn(out_col, F.col(amount_col) * F.col("_rate"))
            .withColumn("OriginalCurrency", F.col("CurrencyCode"))
            .withColumn("CurrencyCode", F.lit(target))
            .drop("_rate_code", "_rate"))


def normalize_key(col: Column) -> Column:
    """A numeric key rendered as its plain decimal digits."""
    return col.cast("long").cast("string")


def invoice_day(col: Column) -> Column:
    """Calendar day of a zoneless timestamp, dropping the time of day."""
    return F.to_date(col)


def parse_invoice_date(df: DataFrame, col: str = "InvoiceDate", out: str = "Date") -> DataFrame:
    return df.withColumn(out, invoice_day(F.col(col)))


def rule_reason(codes: Sequence[str] = ACCEPTED_CURRENCIES) -> Column:
    """The first loading rule a line breaks, or null when it passes all."""
    return (F.when(F.col("ItemKey").isNull(), F.lit(RULE_REASONS[0]))
            .when(F.col("SalesRepKey").isNull(), F.lit(RULE_REASONS[1]))
            .when(~not_zero(F.col("InvoiceAmount")), F.lit(RULE_REASONS[2]))
            .when(~accepted_currency(F.col("CurrencyCode"), codes), F.lit(RULE_REASONS[3]))
            .when(F.col("InvoiceDate").isNull(), F.lit(RULE_REASONS[4])))


def passes_rules(codes: Sequence[str] = ACCEPTED_CURRENCIES) -> Column:
    return (F.col("ItemKey").isNotNull() & F.col("SalesRepKey").isNotNull()
            & not_zero(F.col("InvoiceAmount"))
            & accepted_currency(F.col("CurrencyCode"), codes)
            & F.col("InvoiceDate").isNotNull())


def clean_lines(lines: DataFrame, rates: DataFrame,
                codes: Sequence[str] = ACCEPTED_CURRENCIES,
                items: Sequence[int] | None = None,
                columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Current version of every line that passes the loading rules.

    Keeps ``columns`` and adds ``Date`` (the invoice day), ``AmountUsd`` and
    ``OriginalCurrency``, and relabels ``CurrencyCode`` as USD. ``items``
    optionally restricts the result to a list of items.
    """
    accepted = F.array(*map(F.lit, codes))
    # Only the place of a line's code in the list goes through the shuffle: 0 or null if not accepted.
    current = latest_versions(lines.select(*columns).withColumn(
        "CurrencyCode", F.array_position(accepted, F.col("CurrencyCode")).cast("int")))
    current = current.withColumn("CurrencyCode", F.get(accepted, F.col("CurrencyCode") - 1))
    kept = current.filter(passes_rules(codes))
    if items is not None:
        kept = select_items(kept, items)
    kept = parse_invoice_date(kept)
    return convert_currency(kept, rates, codes=codes)
