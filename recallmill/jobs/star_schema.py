"""Split recalls into a fact table of surrogate keys and one table per dimension.

Surrogate keys are derived from each member's hash, so assigning them to the facts needs no shuffle
join with the dimensions. The low bits of the key disambiguate hash collisions, and only the rare
colliding members require a lookup.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallmill.jobs.checks import check_each_key_has_one_row
from recallmill.jobs.together import run_concurrently
from recallmill.operators.joins import lookup_join
from recallmill.operators.shaping import explode_rows, union_all
from recallmill.sources.scratch import materialize
from recallmill.sources.tables import write_table
from recallmill.sources.versions import Versions

# Maps each dimension to its source column in the recalls.
DIMENSIONS = {
    "firm": "recalling_firm",
    "state": "state",
    "category": "reason_category",
    "classification": "classification",
}

COLLISION_BITS = 8


def _hashed_key(column: str) -> Column:
    return F.shiftleft(F.xxhash64(column), COLLISION_BITS)


def _build_dimension(recalls: DataFrame, column: str) -> DataFrame:
    # Null sorts first, so it always keeps its hashed key and is never needed as a join key.
    collision_window = Window.partitionBy(_hashed_key("member")).orderBy(
        F.asc_nulls_first("member")
    )
    members = recalls.select(F.col(column).alias("member")).distinct()
    collision_offset = F.row_number().over(collision_window) - 1
    return members.withColumn("member_key", _hashed_key("member") + collision_offset)


def _with_dimension_key(facts: DataFrame, name: str, dimension: DataFrame) -> DataFrame:
    column = DIMENSIONS[name]
    key_column = f"{name}_key"
    collisions = dimension.where(F.col("member_key") != _hashed_key("member"))
    if collisions.isEmpty():
        return facts.withColumn(key_column, _hashed_key(column))
    joined = lookup_join(
        facts, materialize(collisions.toDF(column, key_column)), [column]
    )
    return joined.withColumn(key_column, F.coalesce(key_column, _hashed_key(column)))


def build_star_schema(recalls: DataFrame, output_dir: str) -> DataFrame:
    """Publish ``recall_facts`` and a ``dim_`` table per dimension.

    Returns ``(dimension, member, member_key, fact_rows)``, computed from the written tables.
    """
    spark = recalls.sparkSession
    facts = staged = materialize(recalls.select("record_seq", *DIMENSIONS.values()))
    with Versions(spark, output_dir).publish() as version_dir:
        write_steps = [
            partial(
                write_table,
                _build_dimension(staged, column),
                version_dir,
                f"dim_{name}",
            )
            for name, column in DIMENSIONS.items()
        ]
        dimensions = dict(zip(DIMENSIONS, run_concurrently(spark, *write_steps)))
        for name, dimension in dimensions.items():
            facts = _with_dimension_key(facts, name, dimension)
        facts = write_table(
            facts.drop(*DIMENSIONS.values()), version_dir, "recall_facts"
        )

        members = union_all(
            dimension.withColumn("dimension", F.lit(name))
            for name, dimension in dimensions.items()
        )
        foreign_keys = explode_rows(
            {"dimension": n, "member_key": F.col(f"{n}_key")} for n in DIMENSIONS
        )
        key_counts = materialize(
            facts.select(foreign_keys).groupBy("dimension", "member_key").count()
        )
        check_each_key_has_one_row(key_counts.drop("count"), members)
    return members.join(key_counts, ["dimension", "member_key"]).select(
        "dimension", "member", "member_key", F.col("count").alias("fact_rows")
    )
