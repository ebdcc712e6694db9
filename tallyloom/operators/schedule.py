"""The screening schedule over time: how it changed, which films led, and what to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions import duck, times
from tallyloom.operators.reports import SETTLED_AMOUNT_TEXT, SETTLED_COUNT_TEXT, SUM_TYPE, settled_amount, settled_count
from tallyloom.sources.landed import current_records, load_current, read_landed

# What makes a show another one than before.
SHOW_FIELDS = ["film_name", "hall", "show_time", "language", "version", "seats"]
SHORT_TIME = r"^[0-9]:[0-9]{2}\z"


def show_history(screenings: DataFrame) -> DataFrame:
    """From which fetch to which each show was planned with the same film, hall, time and so on.

    ``screenings`` holds all fetches. A show that is missing from a fetch between two others
    has an interval before and one after. If a fetch has a show several times, its first
    record counts; shows without a number are left out.
    """
    # One row for each show date and fetch.
    fetches = screenings.select("period", "snapshot").distinct()
    fetches = fetches.withColumn("nth", F.row_number().over(Window.partitionBy("period").orderBy("snapshot")))
    time = F.when(F.col("show_time").rlike(SHORT_TIME), F.concat(F.lit("0"), "show_time")).otherwise(F.col("show_time"))
    plan = F.struct(*[(time if c == "show_time" else F.col(c)).alias(c) for c in SHOW_FIELDS]).alias("plan")
    first = F.min(F.struct("part_no", "row_no", "fetched_on", plan)).alias("record")
    shows = screenings.where("show_no IS NOT NULL").groupBy("period", "show_no", "snapshot").agg(first)
    shows = shows.join(F.broadcast(fetches), ["period", "snapshot"])

    by_fetch = Window.partitionBy("period", "show_no").orderBy("nth")
    goes_on = (F.lag("nth").over(by_fetch) == F.col("nth") - 1) & F.lag("record.plan").over(by_fetch).eqNullSafe(F.col("record.plan"))
    begins = (~F.coalesce(goes_on, F.lit(False))).cast("int")
    shows = shows.withColumn("begins", begins).withColumn("interval", F.sum("begins").over(by_fetch))
    held = shows.groupBy("period", "show_no", "interval").agg(
        F.min("snapshot").alias("from_snapshot"), F.max("snapshot").alias("to_snapshot"),
        F.min_by("record.fetched_on", "nth").alias("first_fetched"), F.max_by("record.fetched_on", "nth").alias("last_fetched"),
        F.min_by("record.plan", "nth").alias("plan"),
    )
    return held.select("period", "show_no", "from_snapshot", "to_snapshot", "first_fetched", "last_fetched", "plan.*")


def run_show_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return show_history(read_landed(spark, data_dir, "screenings"))


_PADDED = f"CASE WHEN regexp_matches(show_time, '{SHORT_TIME}') THEN '0' || show_time ELSE show_time END"
SHOW_HISTORY_SQL = (
    "WITH f AS (SELECT period, snapshot, dense_rank() OVER (PARTITION BY period ORDER BY snapshot) AS nth "
    "FROM (SELECT DISTINCT period, snapshot FROM screenings)), "
    f"s AS (SELECT period, show_no, snapshot, fetched_on, film_name, hall, {_PADDED} AS show_time, language, version, seats, "
    "row_number() OVER (PARTITION BY period, show_no, snapshot ORDER BY part_no, row_no) AS copy FROM screenings WHERE show_no IS NOT NULL), "
    "n AS (SELECT s.*, nth, nth - row_number() OVER (PARTITION BY period, show_no, film_name, hall, show_time, language, version, seats "
    "ORDER BY nth) AS island FROM s JOIN f USING (period, snapshot) WHERE copy = 1) "
    "SELECT period, show_no, min(snapshot) AS from_snapshot, max(snapshot) AS to_snapshot, arg_min(fetched_on, nth) AS first_fetched, "
    f"arg_max(fetched_on, nth) AS last_fetched, {', '.join(SHOW_FIELDS)} FROM n GROUP BY period, show_no, island, {', '.join(SHOW_FIELDS)}"
)


# ---- weekly chart ---------------------------------------------------------------------------

def weekly_film_chart(screenings: DataFrame, as_of: str) -> DataFrame:
    """Films of every week by box office, with the change from the week before.

    ``screenings`` are current records; those from ``as_of`` on are left out. Films with equal
    takings share a place. Figures that can't be read count as 0.
    """
    zero = F.lit(0)
    lines = screenings.where(F.col("period") < str(as_of)).select(
        F.date_trunc("week", times.parse_day("period")).cast("date").alias("week"),
        F.coalesce(F.trim("film_code"), F.lit("")).alias("film_code"),
        *[F.coalesce(settled_count(c), zero).alias(c) for c in ("audience", "seats")],
        F.coalesce(settled_amount("box_office"), zero).alias("box_office"),
    )
    films = lines.groupBy("week", "film_code").agg(
        F.count("*").alias("shows"), F.sum("audience").alias("audience"), F.sum("seats").alias("seats"),
        F.sum("box_office").cast(SUM_TYPE).alias("box_office"),
    )
    # From here on there is one row for each film and week.
    by_week = Window.partitionBy("film_code").orderBy("week")
    before = F.when(F.lag("week").over(by_week) == F.date_sub("week", 7), F.lag("box_office").over(by_week))
    return films.select(
        "week", "film_code", F.rank().over(Window.partitionBy("week").orderBy(F.desc("box_office"))).alias("place"),
        "shows", "audience", "seats", F.try_divide(F.col("audience").cast("double"), "seats").alias("occupancy"), "box_office",
        (F.col("box_office") - F.coalesce(before, zero)).cast(SUM_TYPE).alias("change"),
    )


def run_weekly_film_chart(spark: SparkSession, data_dir: str, as_of: str = "2024-04-30") -> DataFrame:
    return weekly_film_chart(load_current(spark, data_dir, "screenings"), as_of)


def _number_sql(c: str, pattern: str, kind: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{pattern}') THEN CAST({c} AS {kind}) ELSE 0 END"


WEEKLY_FILM_CHART_SQL = (
    f"WITH {duck.current_cte('c', 'screenings')}, "
    "f AS (SELECT CAST(date_trunc('week', CAST(period AS DATE)) AS DATE) AS week, coalesce(trim(film_code, ' '), '') AS film_code, "
    f"count(*) AS shows, CAST(sum({_number_sql('audience', SETTLED_COUNT_TEXT, 'INTEGER')}) AS BIGINT) AS audience, "
    f"CAST(sum({_number_sql('seats', SETTLED_COUNT_TEXT, 'INTEGER')}) AS BIGINT) AS seats, "
    f"CAST(sum({_number_sql('box_office', SETTLED_AMOUNT_TEXT, 'DECIMAL(14,2)')}) AS DECIMAL(38,2)) AS box_office "
    "FROM c WHERE period < '2024-04-30' GROUP BY 1, 2) "
    "SELECT f.week, f.film_code, CAST(rank() OVER (PARTITION BY f.week ORDER BY f.box_office DESC) AS INTEGER) AS place, f.shows, f.audience, "
    "f.seats, CASE WHEN f.seats <> 0 THEN CAST(f.audience AS DOUBLE) / f.seats END AS occupancy, f.box_office, "
    "CAST(f.box_office - coalesce(p.box_office, 0) AS DECIMAL(38,2)) AS change "
    "FROM f LEFT JOIN f p ON p.film_code = f.film_code AND p.week = f.week - INTERVAL 7 DAY"
)


# ---- forecast -------------------------------------------------------------------------------

FORECAST_DAYS = 30
# Seats that a cell must have had before its own occupancy counts as much as the wider one's.
PRIOR_SEATS = 50_000
SEATS_TEXT = r"^[0-9]{1,6}\z"


def _features(shows: DataFrame) -> DataFrame:
    day = times.parse_day("period")
    hour = F.regexp_extract("show_time", r"^([0-9]{1,2}):[0-9]{2}\z", 1).try_cast("int")
    return shows.withColumns({
        "places": F.when(F.col("seats").rlike(SEATS_TEXT), F.col("seats").cast("int")),
        "weekend": F.dayofweek(day).isin(1, 7), "part_of_day": F.floor(hour / 3), "film": F.trim("film_code"),
    })


def forecast_attendance(screenings: DataFrame, as_of: str, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected final audience of each show from ``as_of`` on, by what was known that day.

    ``screenings`` holds all fetches; those made after ``as_of`` are not looked at. A show's
    seats are filled like those of earlier shows at such a time of day and week, as far as there
    were enough of them, and then adjusted to how its film has done. The forecast is null if the
    number of seats can't be read.
    """
    first = dt.date.fromisoformat(str(as_of))
    last = first + dt.timedelta(days=days - 1)
    known = _features(current_records(screenings.where(F.col("fetched_on") <= str(as_of))))
    past = known.where(F.col("period") < str(first)).withColumn("people", settled_count("audience")).where("places > 0 AND people >= 0")
    total = past.agg(F.sum("people").alias("people"), F.sum("places").alias("places"))
    overall = F.coalesce(F.try_divide("all.people", "all.places"), F.lit(0.0))

    # The groups below are few: parts of the day, and films.
    by_time = past.groupBy("weekend", "part_of_day").agg(F.sum("people").alias("time_people"), F.sum("places").alias("time_places"))
    by_film = past.groupBy("film").agg(F.sum("people").alias("film_people"), F.sum("places").alias("film_places"))
    shows = known.where(F.col("period").between(str(first), str(last)))
    shows = shows.join(F.broadcast(by_time), ["weekend", "part_of_day"], "left").join(F.broadcast(by_film), "film", "left")
    shows = shows.crossJoin(F.broadcast(total.select(F.struct("people", "places").alias("all"))))  # a single row

    def share(people: str, places: str) -> F.Column:
        own = [F.coalesce(c, F.lit(0)) for c in (people, places)]
        return (own[0] + PRIOR_SEATS * overall) / (own[1] + PRIOR_SEATS)

    film_factor = F.coalesce(F.try_divide(share("film_people", "film_places"), overall), F.lit(1.0))
    expected = F.col("places") * share("time_people", "time_places") * film_factor
    expected = F.when(expected > F.col("places"), F.col("places")).otherwise(expected)
    return shows.select("period", "snapshot", "part_no", "row_no", "show_no", expected.cast("double").alias("expected_audience"))


def run_forecast_attendance(spark: SparkSession, data_dir: str, as_of: str = "2024-04-10") -> DataFrame:
    return forecast_attendance(read_landed(spark, data_dir, "screenings"), as_of)
