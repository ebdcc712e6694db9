"""Business reports over the current landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions import duck, times
from tallyloom.sources.landed import LANDED_TABLES, load_current

# Money and counts are text; only plain decimals with at most two places are read.
AMOUNT_TEXT = r"^-?\d+(\.\d{1,2})?\z"
COUNT_TEXT = r"^-?\d+\z"


def amount(c: str) -> F.Column:
    return F.when(F.col(c).rlike(AMOUNT_TEXT), F.col(c).try_cast("decimal(18,2)"))


def revenue_by_business_day(tickets: DataFrame) -> DataFrame:
    """Ticket takings per cinema and trading day.

    ``takings`` sums every readable ``pay_amount`` (refunds are negative),
    ``refunds`` the negative part alone; ``unreadable_amounts`` counts lines whose
    amount text is present but not a plain decimal. Partial aggregation combines rows
    map-side, so a cinema holding a large share of sales is one row per task before
    the shuffle.
    """
    pay = amount("pay_amount")
    return tickets.groupBy("cinema_code", "business_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("ticket_count").rlike(COUNT_TEXT), F.col("ticket_count").try_cast("bigint"))).alias("tickets"),
        F.sum(pay).alias("takings"),
        F.sum(F.when(pay < 0, pay)).alias("refunds"),
        F.count(F.when(F.col("pay_amount").isNotNull() & pay.isNull(), F.lit(1))).alias("unreadable_amounts"),
    )


def run_revenue_by_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takings per cinema and trading day over the current ticket records."""
    return revenue_by_business_day(load_current(spark, data_dir, "ticket_lines"))


REVENUE_BY_BUSINESS_DAY_SQL = (
    f"WITH {duck.current_cte('c', 'ticket_lines')}, {duck.timed('t', 'c', 'sale_time', 'seconds', 6)}, "
    f"a AS (SELECT *, CASE WHEN regexp_matches(pay_amount, '{AMOUNT_TEXT}') THEN CAST(pay_amount AS DECIMAL(18,2)) END AS pay, "
    f"CASE WHEN regexp_matches(ticket_count, '{COUNT_TEXT}') THEN CAST(ticket_count AS BIGINT) END AS n FROM t) "
    "SELECT cinema_code, business_date, count(*) AS lines, sum(n) AS tickets, sum(pay) AS takings, "
    "sum(CASE WHEN pay < 0 THEN pay END) AS refunds, "
    "count(CASE WHEN pay_amount IS NOT NULL AND pay IS NULL THEN 1 END) AS unreadable_amounts "
    "FROM a GROUP BY cinema_code, business_date"
)


# ---- monthly settlement ------------------------------------------------------------------

# A readable amount has up to 12 digits before the point, a readable count up to 6.
SETTLED_AMOUNT_TEXT = r"^-?[0-9]{1,12}(\.[0-9]{1,2})?\z"
SETTLED_COUNT_TEXT = r"^-?[0-9]{1,6}\z"
SUM_TYPE = "decimal(38,2)"

# Landed table -> (its amount column, the settlement's column).
SETTLED_TABLES = {
    "ticket_lines": ("pay_amount", "ticket_amount"),
    "concession_lines": ("pay_amount", "concession_amount"),
    "card_topups": ("amount", "topup_amount"),
    "coupon_redemptions": ("coupon_pay_amount", "coupon_amount"),
}


def settled_amount(c: str) -> F.Column:
    return F.when(F.col(c).rlike(SETTLED_AMOUNT_TEXT), F.col(c).try_cast("decimal(14,2)"))


def settled_count(c: str) -> F.Column:
    return F.when(F.col(c).rlike(SETTLED_COUNT_TEXT), F.col(c).try_cast("int"))


def clean_cinema(c: str) -> F.Column:
    """A cinema's name without outer spaces and with full-width brackets; null becomes ''."""
    return F.coalesce(F.translate(F.trim(c), "()", "（）"), F.lit(""))


def covered_once(records: DataFrame) -> DataFrame:
    """``records`` without day slices of months that are there as a month slice too."""
    months = records.where(F.col("span") == "month").select(F.col("period").alias("month_period")).distinct()
    # One row per calendar month.
    repeated = (F.col("span") == "day") & (F.substring("period", 1, 7) == F.col("month_period"))
    return records.join(F.broadcast(months), repeated, "left_anti")


def monthly_settlement(tables: dict[str, DataFrame]) -> DataFrame:
    """Takings, top-ups and coupon payments per cinema and month of the business date.

    ``tables`` maps the names in ``SETTLED_TABLES`` to current records. Refunds are negative.
    An amount that can't be read adds nothing to its sum and one to ``bad_amounts``. The
    tables are summed up together in one shuffle, after partial sums in every task.
    """
    targets = [target for _, target in SETTLED_TABLES.values()]
    lines = None
    for name, records in tables.items():
        column, own = SETTLED_TABLES[name]
        amount_read = settled_amount(column)
        line = covered_once(records).select(
            clean_cinema("cinema_name").alias("cinema"),
            F.date_format("business_date", "yyyy-MM").alias("month"),
            *[(amount_read if t == own else F.lit(None).cast("decimal(14,2)")).alias(t) for t in targets],
            amount_read.isNull().cast("int").alias("bad"),
        )
        lines = line if lines is None else lines.unionByName(line)
    sums = [F.coalesce(F.sum(t), F.lit(0)).cast(SUM_TYPE).alias(t) for t in targets]
    return lines.groupBy("cinema", "month").agg(*sums, F.sum("bad").alias("bad_amounts"))


def run_monthly_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale counts once, even if it landed in a month slice and in a day slice."""
    return monthly_settlement({name: load_current(spark, data_dir, name) for name in SETTLED_TABLES})


def clean_cinema_sql(c: str) -> str:
    return f"coalesce(translate(trim({c}, ' '), '()', '（）'), '')"


def _settled_sql(name: str) -> str:
    column, own = SETTLED_TABLES[name]
    spec = LANDED_TABLES[name]
    amounts = ", ".join(f"{'a' if t == own else '0'} AS {t}" for _, t in SETTLED_TABLES.values())
    return (
        f"(WITH {duck.current_cte('c', name)}, {duck.timed('t', 'c', spec.time_column, 'seconds', spec.day_start_hour)}, "
        f"v AS (SELECT *, CASE WHEN regexp_matches({column}, '{SETTLED_AMOUNT_TEXT}') THEN CAST({column} AS DECIMAL(14,2)) END AS a "
        f"FROM t WHERE NOT (span = 'day' AND substr(period, 1, 7) IN (SELECT period FROM {name} WHERE span = 'month'))) "
        f"SELECT {clean_cinema_sql('cinema_name')} AS cinema, strftime(business_date, '%Y-%m') AS month, {amounts}, "
        f"CASE WHEN a IS NULL THEN 1 ELSE 0 END AS bad FROM v)"
    )


MONTHLY_SETTLEMENT_SQL = (
    "SELECT cinema, month, "
    + ", ".join(f"CAST(coalesce(sum({t}), 0) AS DECIMAL(38,2)) AS {t}" for _, t in SETTLED_TABLES.values())
    + ", CAST(sum(bad) AS BIGINT) AS bad_amounts FROM ("
    + " UNION ALL ".join(_settled_sql(name) for name in SETTLED_TABLES)
    + ") GROUP BY cinema, month"
)


# ---- screening reports against ticket sales ------------------------------------------------

def reconcile_box_office(screenings: DataFrame, tickets: DataFrame, as_of) -> DataFrame:
    """Cinemas and show dates before ``as_of`` whose reported and sold figures differ.

    Both inputs are current records. A screening's show date is its slice's; refunded tickets
    have a count of -1 and so subtract. Figures that can't be read count as 0. Both sides are
    summed up in one shuffle, so a side without records comes out as 0.
    """
    zero, nothing = F.lit(0), F.lit(0).cast("decimal(25,2)")
    reported = screenings.select(
        clean_cinema("cinema").alias("cinema"), times.parse_day("period").alias("show_date"),
        F.coalesce(settled_count("audience"), zero).alias("reported_audience"), zero.alias("sold_tickets"),
        F.coalesce(settled_amount("box_office"), zero).cast("decimal(25,2)").alias("reported_amount"),
        nothing.alias("sold_amount"),
    )
    count = F.coalesce(settled_count("ticket_count"), zero)
    sold = tickets.select(
        clean_cinema("cinema_name").alias("cinema"), times.parse_day("show_date").alias("show_date"),
        zero.alias("reported_audience"), count.alias("sold_tickets"), nothing.alias("reported_amount"),
        (F.coalesce(settled_amount("ticket_price"), zero) * count).cast("decimal(25,2)").alias("sold_amount"),
    )
    figures = reported.unionByName(sold).where(F.col("show_date") < F.lit(str(as_of)).cast("date"))
    totals = figures.groupBy("cinema", "show_date").agg(
        F.sum("reported_audience").alias("reported_audience"), F.sum("sold_tickets").alias("sold_tickets"),
        F.sum("reported_amount").cast(SUM_TYPE).alias("reported_amount"),
        F.sum("sold_amount").cast(SUM_TYPE).alias("sold_amount"),
    )
    return totals.where("reported_audience != sold_tickets OR reported_amount != sold_amount")


def run_reconcile_box_office(spark: SparkSession, data_dir: str, as_of="2024-04-30") -> DataFrame:
    """The screening report is the newest fetch of each show date."""
    screenings = load_current(spark, data_dir, "screenings")
    return reconcile_box_office(screenings, load_current(spark, data_dir, "ticket_lines"), as_of)


def _number_sql(c: str, pattern: str, kind: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{pattern}') THEN CAST({c} AS {kind}) ELSE 0 END"


_AMOUNT = (SETTLED_AMOUNT_TEXT, "DECIMAL(14,2)")
_COUNT = (SETTLED_COUNT_TEXT, "INTEGER")
RECONCILE_BOX_OFFICE_SQL = (
    f"WITH {duck.current_cte('s', 'screenings')}, {duck.current_cte('t', 'ticket_lines')}, "
    f"r AS (SELECT {clean_cinema_sql('cinema')} AS cinema, CAST(period AS DATE) AS show_date, "
    f"sum({_number_sql('audience', *_COUNT)}) AS n, sum({_number_sql('box_office', *_AMOUNT)}) AS a FROM s GROUP BY 1, 2), "
    f"k AS (SELECT {clean_cinema_sql('cinema_name')} AS cinema, {times.sql_parse_day('show_date')} AS show_date, "
    f"sum({_number_sql('ticket_count', *_COUNT)}) AS n, "
    f"sum({_number_sql('ticket_price', *_AMOUNT)} * {_number_sql('ticket_count', *_COUNT)}) AS a FROM t GROUP BY 1, 2) "
    "SELECT cinema, show_date, CAST(coalesce(r.n, 0) AS BIGINT) AS reported_audience, "
    "CAST(coalesce(k.n, 0) AS BIGINT) AS sold_tickets, CAST(coalesce(r.a, 0) AS DECIMAL(38,2)) AS reported_amount, "
    "CAST(coalesce(k.a, 0) AS DECIMAL(38,2)) AS sold_amount FROM r FULL JOIN k USING (cinema, show_date) "
    "WHERE show_date < DATE '2024-04-30' AND (coalesce(r.n, 0) <> coalesce(k.n, 0) OR coalesce(r.a, 0) <> coalesce(k.a, 0))"
)
