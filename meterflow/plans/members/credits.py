"""Capital credits: allocate each year's margin to members in proportion to their billed amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from meterflow.execution import materialize
from meterflow.operators.joins import lookup_join
from meterflow.operators.sequences import range_chunks, with_sums_before

MEMBER_YEAR_KEY = ["memberno", "billing_year"]


def compute_patronage(
    bills: DataFrame, invoice_lines: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute the invoiced total in ``cents`` and number of ``accounts`` per member and year."""
    bill_years = bills.filter("dts IS NOT NULL").selectExpr(
        "bill_id bill_key", "year(dts) billing_year"
    )
    member_accounts = accounts.filter("memberno IS NOT NULL").select(
        "accountno", "memberno"
    )
    return (
        invoice_lines.groupBy("bill_key", "accountno")
        .agg(F.sum("amount").alias("amount"))
        .join(bill_years, "bill_key")
        .groupBy("accountno", "billing_year")
        .agg(F.sum("amount").alias("amount"))
        .join(member_accounts, "accountno")
        .groupBy(MEMBER_YEAR_KEY)
        .agg(
            expr("count(*) AS accounts"),
            expr("CAST(sum(amount) * 100 AS decimal(30)) cents"),
        )
    )


def allocate_margins(patronage: DataFrame, margin_percent: Decimal | int) -> DataFrame:
    """Allocate a percentage of each year's positive patronage to members, exact to the cent.

    ``patronage`` comes from :func:`compute_patronage`. Uses the largest remainder method: shares
    are rounded down and leftover cents go to the largest remainders, with ties broken by lowest
    member number. ``balance`` is the member's cumulative allocation through each year.
    """
    positive_patronage = materialize(patronage.filter("cents > 0"))
    numerator, denominator = Decimal(str(margin_percent)).as_integer_ratio()
    yearly_totals = positive_patronage.groupBy("billing_year").agg(
        expr("sum(cents) AS all_cents"),
        expr(f"sum(cents) * {numerator} DIV {100 * denominator} AS margin"),
    )
    shares = lookup_join(
        positive_patronage, yearly_totals, ["billing_year"]
    ).selectExpr(
        "*",
        "margin * cents DIV all_cents AS share",
        "margin * cents % all_cents AS lost",
    )
    remainder_order = [desc("lost"), "memberno"]
    ranked = with_sums_before(
        range_chunks(shares, ["billing_year", *remainder_order]),
        ["billing_year"],
        col("chunk"),
        remainder_order,
        {"members": lit(1), "shares": col("share")},
    )
    allocated_cents = (
        "CAST(share + int(members_before < margin - shares_overall) AS decimal(20))"
    )
    cumulative_window = Window.partitionBy("memberno").orderBy("billing_year")
    return ranked.selectExpr(
        *MEMBER_YEAR_KEY,
        "accounts",
        "CAST(cents * 0.01 AS decimal(28,2)) AS patronage",
        f"CAST({allocated_cents} * 0.01 AS decimal(28,2)) AS allocated",
    ).withColumn(
        "balance", F.sum("allocated").over(cumulative_window).cast("decimal(28,2)")
    )
