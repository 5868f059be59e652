"""Determine from API responses which pages belong to a pull and whether the pull is complete."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallmill.functions.labels import case_when
from recallmill.functions.pages import page_name, result_count, parse_strict_json_object
from recallmill.functions.parsing import compact_date
from recallmill.operators.joins import lookup_join
from recallmill.operators.ordering import latest_per_key
from recallmill.operators.shaping import fill_missing_groups, domain_df, named_struct
from recallmill.vocabulary import MAX_PAGES_PER_RANGE, PULL_YEARS

RANGE_KEY = ["run_id", "range_year"]

# Pagination stop reasons that leave a year incomplete.
FAILURE_STOP_REASONS = ("missing", "error", "cap")

# Number of bisections needed to split a year into single days.
MAX_BISECTION_DEPTH = 9


def paginate_ranges(
    responses: DataFrame,
    years: range = PULL_YEARS,
    max_pages: int = MAX_PAGES_PER_RANGE,
) -> DataFrame:
    """Replay pagination for each run and year up to the first stop condition.

    Returns one row per run and year with ``stop_reason``, ``run_ok`` and ``landed``, an array of
    ``(response_id, file_name, records)`` for the pages to keep. Live responses may include a
    ``continued`` column. It is set for years that were split into date ranges and is true where
    pagination continues after a short page or the page cap.
    """
    expected_ranges = responses.select("run_id").distinct()
    expected_ranges = expected_ranges.withColumn(
        "range_year", F.explode(F.lit(list(years)))
    )
    range_steps = (
        _get_latest_attempts(
            responses.where(F.col("range_year").between(years[0], years[-1])), max_pages
        )
        .groupBy(*RANGE_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("step", "stop", "page"))).alias(
                "steps"
            )
        )
    )
    # Pagination continues while the steps are contiguous and have no stop reason.
    can_continue = F.transform(
        "steps", lambda step, i: (step["step"] == i) & step["stop"].isNull()
    )
    last_step = F.array_position(F.array_append(can_continue, False), False) - 1
    reached_steps = F.filter("steps", lambda step: step["step"] <= F.col("last_step"))
    stop_reason = F.coalesce(
        F.try_element_at("reached", F.lit(-1))["stop"], F.lit("missing")
    )
    run_failed = F.bool_or(F.col("stop_reason").isin(*FAILURE_STOP_REASONS))
    return (
        expected_ranges.join(range_steps, RANGE_KEY, "left")
        .withColumn("last_step", last_step)
        .withColumn("reached", reached_steps)
        .select(
            *RANGE_KEY,
            stop_reason.alias("stop_reason"),
            F.coalesce(F.array_compact("reached.page"), F.array()).alias("landed"),
        )
        .withColumn("run_ok", ~run_failed.over(Window.partitionBy("run_id")))
    )


def _classify_responses(responses: DataFrame) -> DataFrame:
    """Add a ``records`` count and a ``refusal`` reason, which is null for valid, non-empty pages."""
    status = F.col("http_status")
    body = F.col("body")
    record_count = F.col("records")
    rejection_reason = case_when(
        [
            (status == 404, "not_found"),
            (status.isNull() | ~status.between(200, 299), "error"),
            (record_count > 0, None),
            (
                record_count.isNull()
                & parse_strict_json_object(body, StructType()).isNull(),
                "error",
            ),
        ],
        "empty",
    )
    return responses.withColumn("records", result_count(body)).withColumn(
        "refusal", rejection_reason
    )


def _get_latest_attempts(responses: DataFrame, max_pages: int) -> DataFrame:
    """Return the latest attempt at each reachable page offset per run and year."""
    offset = F.col("page_skip")
    record_count = F.col("records")
    page_size = F.col("page_size")
    if "continued" not in responses.columns:
        responses = responses.withColumn("continued", F.lit(None).cast("boolean"))
    continued = F.col("continued")
    page_sizes = (
        responses.where(offset == 0)
        .groupBy(*RANGE_KEY)
        .agg(F.max_by("page_limit", "response_id").cast("bigint").alias("page_size"))
    )
    # Reduce each body to a rejection reason and a record count before any shuffle.
    classified = _classify_responses(responses).select(
        *RANGE_KEY, offset, "response_id", record_count, "refusal", continued
    )
    reachable_attempts = (
        lookup_join(classified, page_sizes, RANGE_KEY, "inner")
        .where(F.try_mod(offset, page_size) == 0)
        .where(offset.between(0, page_size * (max_pages - 1)) | continued.isNotNull())
        .withColumn("step", F.try_divide(offset, page_size).cast("int"))
    )
    is_rejected = F.col("refusal").isNotNull()
    stop_reason = case_when(
        [
            (is_rejected, F.col("refusal")),
            (continued, None),
            (record_count < page_size, "short"),
            (F.col("step") >= max_pages - 1, "cap"),
        ]
    )
    page = F.struct(
        "response_id",
        page_name(F.col("range_year"), offset).alias("file_name"),
        record_count,
    )
    return latest_per_key(
        reachable_attempts, [*RANGE_KEY, "step"], ["response_id"]
    ).select(
        *RANGE_KEY,
        "step",
        stop_reason.alias("stop"),
        F.when(~is_rejected, page).alias("page"),
    )


def summarize_ranges(paginated_ranges: DataFrame) -> DataFrame:
    """Return landed page and record counts, the stop reason and the last file per run and year."""
    return paginated_ranges.select(
        *RANGE_KEY,
        F.size("landed").cast("bigint").alias("pages"),
        F.aggregate(
            "landed.records", F.lit(0).cast("bigint"), lambda acc, n: acc + n
        ).alias("records"),
        "stop_reason",
        F.try_element_at("landed.file_name", F.lit(-1)).alias("last_file"),
        "run_ok",
    )


def get_landed_pages(responses: DataFrame, paginated_ranges: DataFrame) -> DataFrame:
    """Return the landed pages with their raw bodies, using ``run_id`` as ``pull_id``."""
    landed_pages = paginated_ranges.select(
        F.col("run_id").alias("pull_id"), "range_year", F.inline("landed")
    )
    bodies = responses.select("response_id", "page_skip", "body")
    return bodies.join(landed_pages, "response_id").select(
        "pull_id", "range_year", "page_skip", "file_name", "body"
    )


def _reported_total() -> Column:
    """Return an aggregate for the total in the latest valid response to a run's initial request."""
    is_initial_success = F.col("range_year").isNull() & F.col("http_status").between(
        200, 299
    )
    body = F.col("body")
    reported_total = F.when(
        is_initial_success & parse_strict_json_object(body, StructType()).isNotNull(),
        F.get_json_object(body, "$.meta.results.total").try_cast("bigint"),
    )
    return F.max_by(
        reported_total, F.when(reported_total.isNotNull(), F.col("response_id"))
    )


def compute_run_health(responses: DataFrame, paginated_ranges: DataFrame) -> DataFrame:
    """Count failed requests, incomplete years and missing records per run.

    A request fails if it has no response, a non-2xx status other than 404, or a 2xx body that is
    not a complete JSON object.
    """
    request_stats = (
        _classify_responses(responses)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("refusal").eqNullSafe("error")).alias("failed_requests"),
            _reported_total().alias("reported_total"),
        )
    )
    ranges_by_run = summarize_ranges(paginated_ranges).groupBy("run_id")
    landed_stats = ranges_by_run.agg(
        F.sum("records").alias("landed_records"),
        F.count_if(F.col("stop_reason").isin(*FAILURE_STOP_REASONS)).alias(
            "incomplete_years"
        ),
    )
    shortfall = F.col("reported_total") - F.col("landed_records")
    return request_stats.join(landed_stats, "run_id").withColumn("shortfall", shortfall)


def recorded_source(recording: str) -> Column:
    """Build a unique source identifier per run, since recordings do not store endpoint URLs."""
    return F.concat(F.lit(f"{recording}#run-"), F.col("run_id").cast("string"))


def build_run_manifests(
    responses: DataFrame, paginated_ranges: DataFrame, source_url: str | Column
) -> DataFrame:
    """Build a manifest for each run whose years are all complete."""
    runs = responses.groupBy("run_id").agg(
        F.lit(source_url).alias("source_url"),
        _format_utc_timestamp(F.max("received_at")).alias("pulled_at"),
        _reported_total().alias("total_reported_by_api"),
    )
    # The collected list is bounded by the number of years times the maximum pages per year.
    contents = (
        paginated_ranges.where("run_ok")
        .groupBy("run_id")
        .agg(
            F.array(F.min("range_year"), F.max("range_year")).alias("years_covered"),
            F.sort_array(F.flatten(F.collect_list("landed.file_name"))).alias("pages"),
        )
    )
    return runs.join(contents, "run_id").withColumnRenamed("run_id", "pull_id")


def _format_utc_timestamp(timestamp: Column) -> Column:
    """Format a naive UTC timestamp as fixed-width ISO 8601, regardless of the session time zone."""
    seconds = F.extract(F.lit("SECOND"), timestamp).cast("double")
    parts = (
        F.to_date(timestamp).cast("string"),
        F.hour(timestamp),
        F.minute(timestamp),
        seconds,
    )
    return F.format_string("%sT%02d:%02d:%09.6f+00:00", *parts)


def plan_date_ranges(
    raw: DataFrame, caps: Sequence[int], years: range = PULL_YEARS
) -> DataFrame:
    """For each cap, split ``years`` into date ranges with at most that many known records.

    A year that exceeds the cap is bisected until each range fits or is a single day. Records are
    aggregated to daily counts once, so later steps scale with the number of days, not records.
    """
    day = F.col("day")
    start = F.col("range.first")
    end = F.col("range.last")
    year_days = F.sequence(
        F.make_date("year", F.lit(1), F.lit(1)), _year_end(F.col("year"))
    )
    calendar = domain_df(raw.sparkSession, "year", years).select(
        F.explode(year_days).alias("day")
    )
    daily_counts = raw.groupBy(
        compact_date(F.col("recall_initiation_date")).alias("day")
    ).count()
    ranges = (
        fill_missing_groups(daily_counts, calendar, ["count"])
        .withColumn("path", _bisection_ranges(day))
        .select("path", "count", F.posexplode("path").alias("depth", "range"))
        .groupBy("range", F.get("path", F.col("depth") - 1).alias("parent"))
        .agg(F.sum("count").alias("records"))
        .withColumn(
            "parent_records", F.sum("records").over(Window.partitionBy("parent"))
        )
        .withColumn("cap", F.explode(F.lit(list(caps))))
    )
    is_candidate = F.col("parent").isNull() | (F.col("parent_records") > F.col("cap"))
    exceeds_cap = F.col("records") > F.col("cap")
    return ranges.where(is_candidate & (~exceeds_cap | (start == end))).select(
        "cap",
        start.alias("range_start"),
        end.alias("range_end"),
        "records",
        exceeds_cap.alias("overflows"),
    )


def _year_end(year: Column) -> Column:
    return F.make_date(year, F.lit(12), F.lit(31))


def _bisection_ranges(day: Column) -> Column:
    """Return the nested ranges containing ``day``, bisecting from its year down to a single day."""

    def append_subrange(path: Column, _: Column) -> Column:
        start, end = (F.element_at(path, -1)[bound] for bound in ("first", "last"))
        midpoint = F.date_add(start, F.floor(F.datediff(end, start) / 2).cast("int"))
        first_half = named_struct(first=start, last=midpoint)
        second_half = named_struct(first=F.date_add(midpoint, 1), last=end)
        return F.array_union(
            path, F.array(F.when(day <= midpoint, first_half).otherwise(second_half))
        )

    initial_path = F.array(
        named_struct(first=F.trunc(day, "year"), last=_year_end(F.year(day)))
    )
    iterations = F.array_repeat(F.lit(0), MAX_BISECTION_DEPTH)
    return F.aggregate(
        iterations,
        initial_path.cast("array<struct<first:date,last:date>>"),
        append_subrange,
    )
