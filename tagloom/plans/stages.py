"""Queries that run each stage of the scoring and association jobs separately, for debugging."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, lit, sort_array, struct

from tagloom.functions import addresses, tokens
from tagloom.operators import association, profiles, scoring, slices
from tagloom.operators.association import DEFAULT_THRESHOLDS, Thresholds
from tagloom.operators.baskets import PAIR_COLUMNS, Baskets
from tagloom.operators.cooccurrence import count_baskets
from tagloom.operators.tag_relations import find_supporting_baskets
from tagloom.plans import REPORT_DAY, WEEK_START
from tagloom.scratch import scratch_path
from tagloom.sinks.output_table import OutputTable
from tagloom.sources import catalog
from tagloom.sources.tables import InputTables

STAGING_TABLE = "tagloom_staging.profile_tag_ip"
# Accept any valid IP address, regardless of token count.
UNFILTERED = scoring.Eligibility(min_tokens=1, excluded=())


def catalog_listing(
    spark: SparkSession,
    data_dir: str,
    table: str = STAGING_TABLE,
    output: str | None = None,
) -> DataFrame:
    """Save the tags as a catalog table, then list the tables in its database with row counts."""
    output = output or scratch_path(spark, "catalog")
    catalog.store_tag_table(InputTables(spark, data_dir).tags(), table, output)
    database = table.partition(".")[0]
    row_count_dfs = [
        spark.table(f"{database}.{name}").agg(
            lit(database).alias("database_name"),
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
        )
        for name in catalog.list_tables(spark, database)
    ]
    return reduce(DataFrame.unionByName, row_count_dfs)


def filter_day(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Return the daily scoring input: rows whose ``dt`` matches ``day`` exactly."""
    return slices.on_day(InputTables(spark, data_dir).tags(), day)


def filter_day_normalized(
    spark: SparkSession, data_dir: str, day: str = WEEK_START
) -> DataFrame:
    """Return the daily association input: rows whose normalized ``dt`` matches ``day``."""
    return slices.loosely_on_day(InputTables(spark, data_dir).tags(), day)


def filter_day_range(
    spark: SparkSession,
    data_dir: str,
    first_day: str = WEEK_START,
    last_day: str = REPORT_DAY,
) -> DataFrame:
    """Return the period scoring input: rows within the date range."""
    return slices.between_days(InputTables(spark, data_dir).tags(), first_day, last_day)


def run_date_slice(
    spark: SparkSession, data_dir: str, run_date: str | None = REPORT_DAY
) -> DataFrame:
    """Return the feed rows for ``run_date`` (today if None), including arrival timestamps."""
    return slices.on_day(InputTables(spark, data_dir).tag_feed(), run_date)


def encode_tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each tag row's tag and weight as a ``token`` column."""
    tagged_df = slices.filter_tagged_rows(InputTables(spark, data_dir).tags())
    return tagged_df.withColumn("token", tokens.encode_token("tagid", "tagweight"))


def decode_tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct token with its row count and its decoded tag and weight."""
    by_token = profiles.tag_tokens(InputTables(spark, data_dir).tags()).groupBy("token")
    return profiles.decode_tokens(by_token.agg(count("*").alias("n_rows")))


def ipv4_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct ``ipid`` with its numeric value, or null if it is not valid IPv4."""
    ips_df = InputTables(spark, data_dir).tags().select("ipid").dropna().distinct()
    return ips_df.withColumn("ip_long", addresses.ipv4_to_long("ipid"))


def tag_profile(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Return each entity's token set for a day, before eligibility filtering."""
    return profiles.tag_profiles(filter_day(spark, data_dir, day))


def render_tag_list(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Render a day's profiles in the text format used in index documents."""
    tag_list = tokens.render_tag_list("tokens").alias("tag_list")
    return tag_profile(spark, data_dir, day).select("ipid", tag_list)


def json_lines_sink(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY, output: str | None = None
) -> DataFrame:
    """Export a day's profiles as JSON lines, and read them back."""
    table = OutputTable(
        spark, output or scratch_path(spark, "profiles"), file_format="json"
    )
    return table.replace(tag_profile(spark, data_dir, day))


def min_tag_gate(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Return a day's profiles with enough tokens to be scored, regardless of IP address."""
    has_min_tokens = col("n_tokens") >= scoring.PUBLIC_PROFILES.min_tokens
    return tag_profile(spark, data_dir, day).filter(has_min_tokens)


def exclude_private_ips(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Return a day's valid public IP addresses, regardless of token count."""
    eligibility = scoring.Eligibility(min_tokens=1)
    tokens_df = profiles.tag_tokens(filter_day(spark, data_dir, day)).distinct()
    return scoring.eligible_profiles(
        tokens_df, count("*"), eligibility=eligibility
    ).drop("tag_time")


def tag_points_lookup(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Look up the points for a day's tokens, defaulting to 0 for tags with no scorecard rule."""
    tables = InputTables(spark, data_dir)
    points_df = scoring.daily_token_points(
        slices.on_day(tables.tags(), day), tables.scorecard()
    )
    return points_df.select("ip", "token", "tag", "points")


def profile_score(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Score every valid IP for a day, without the token count and private IP filters."""
    tables = InputTables(spark, data_dir)
    scores_df = scoring.daily_scores(
        slices.on_day(tables.tags(), day), tables.scorecard(), UNFILTERED
    )
    return scores_df.select("ip", "n_tokens", "score")


def tag_points_map(
    spark: SparkSession, data_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """Render each valid IP's distinct tags and their points for a day as ``tag=points`` text."""
    tables = InputTables(spark, data_dir)
    tokens_df = profiles.tag_tokens(slices.on_day(tables.tags(), day))
    scores_df = scoring.score_profiles(tokens_df, tables.scorecard(), UNFILTERED)
    return scores_df.select(
        "ip", tokens.render_tag_points("tag_points").alias("tag_points")
    )


def entity_tag_pairs(
    spark: SparkSession, data_dir: str, day: str = WEEK_START
) -> DataFrame:
    """Return the IP-tag pairs used for association rule mining, including duplicates."""
    return slices.pairs_for_day(InputTables(spark, data_dir).tags(), day)


def entity_baskets(
    spark: SparkSession, data_dir: str, day: str = WEEK_START
) -> DataFrame:
    """Return each IP's sorted ``tags`` for a day, with a parallel array of row counts."""
    tag_counts_df = _load_baskets(spark, data_dir, day).multiplicities()
    items = sort_array(collect_list(struct("tagid", "n")))
    return tag_counts_df.groupBy("ipid").agg(
        items["tagid"].alias("tags"), items["n"].alias("n_rows")
    )


def entity_count(
    spark: SparkSession, data_dir: str, day: str = WEEK_START
) -> DataFrame:
    """Return a day's distinct IP count, the denominator used to compute support."""
    return (
        _load_baskets(spark, data_dir, day)
        .totals()
        .withColumnRenamed("n_baskets", "n_entities")
    )


def tag_cooccurrence(
    spark: SparkSession, data_dir: str, day: str = WEEK_START
) -> DataFrame:
    """Count the IPs on which each tag pair co-occurs on a day."""
    return pair_statistics(spark, data_dir, day).select(*PAIR_COLUMNS, "count_ab")


def pair_statistics(
    spark: SparkSession, data_dir: str, day: str = WEEK_START
) -> DataFrame:
    """Return the four counts used to compute each pair's support and confidences."""
    return count_baskets(_load_baskets(spark, data_dir, day)).pairs


def strong_rules(
    spark: SparkSession,
    data_dir: str,
    day: str = WEEK_START,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Mine a day's strong association rules, including the counts omitted from stored rules."""
    return association.mine_rules(_load_baskets(spark, data_dir, day), thresholds)


def basket_tag_pairs(
    spark: SparkSession,
    data_dir: str,
    day: str = WEEK_START,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the IPs supporting each strong rule, with pair counts that include duplicate rows."""
    baskets = _load_baskets(spark, data_dir, day)
    return find_supporting_baskets(baskets, association.mine_rules(baskets, thresholds))


def _load_baskets(spark: SparkSession, data_dir: str, day: str) -> Baskets:
    return Baskets(entity_tag_pairs(spark, data_dir, day))
