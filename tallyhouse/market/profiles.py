"""Extract fundamentals from downloaded company profiles and stage them for loading."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    lit,
    nullif,
    struct,
    when,
)

from tallyhouse.functions.json_text import whole_object, with_members
from tallyhouse.functions.rows import row_to_json
from tallyhouse.functions.times import day_of
from tallyhouse.market.feeds import FUNDAMENTALS
from tallyhouse.market.staging import read_staged, stage_batches
from tallyhouse.market.validation import check_records
from tallyhouse.operators.partitions import ensure_parallelism

_OPTIONAL_FIELD_KEYS = [
    field.key for field in FUNDAMENTALS.fields if not field.required
]

STAGED_PROFILE_SCHEMA = (
    "profile_id bigint, ticker string, fetch_timestamp timestamp_ntz, failure string, failed_body string, "
    + ", ".join(f"{key} string" for key in _OPTIONAL_FIELD_KEYS)
)


def extract_profile_fields(profiles_df: DataFrame) -> DataFrame:
    """Extract each profile's top-level fundamentals fields as strings, converting NaN to null.

    The ticker and timestamp come from the request, not the response. If `body` is not a single JSON object, `failure`
    is set to 'null' or 'invalid' and the body is kept in `failed_body`.
    """
    body, response = col("body"), col("answer")
    responses_df = ensure_parallelism(profiles_df, "profile_id").withColumn(
        "answer", explode_outer(array(whole_object(body)))
    )
    return with_members(responses_df, response, _OPTIONAL_FIELD_KEYS).withColumns(
        {
            **{key: nullif(key, lit("NaN")) for key in _OPTIONAL_FIELD_KEYS},
            "fetch_timestamp": col("fetched_at"),
            "failure": when(body.isNull(), "null").when(response.isNull(), "invalid"),
            "failed_body": when(response.isNull(), body),
        }
    )


def stage_profiles(profiles_df: DataFrame, staging_dir: str) -> DataFrame:
    """Stage the output of `extract_profile_fields`, one batch per run, and read the staged records back."""
    batch_col = concat(lit("fundamental@"), "run_id")
    batches = stage_batches(
        extract_profile_fields(profiles_df),
        STAGED_PROFILE_SCHEMA,
        profiles_df,
        batch_col,
        staging_dir,
    )
    return read_staged(
        profiles_df.sparkSession, STAGED_PROFILE_SCHEMA, staging_dir, batches
    )


def validate_profiles(staged_df: DataFrame) -> DataFrame:
    """Validate staged profiles, using `profile_id` as the arrival order. Failed fetches are rejected on field 'body'."""
    records_df = staged_df.withColumns(
        {
            "feed": lit("fundamental"),
            "id": concat(lit("profile-"), "profile_id"),
            "source_id": col("profile_id"),
            "position": col("failure").isNull().cast("int"),
            "arrival": col("profile_id"),
            "received_on": day_of("fetch_timestamp"),
        }
    )
    raw_record = coalesce(
        "failed_body",
        row_to_json(struct("ticker", "fetch_timestamp", *_OPTIONAL_FIELD_KEYS)),
    )
    error_columns = {
        "field": when(col("failure").isNotNull(), "body").otherwise(col("field")),
        "reason": coalesce("failure", "reason"),
    }
    return (
        check_records(records_df, FUNDAMENTALS, raw_record, "failure")
        .withColumns(error_columns)
        .drop("failure")
    )
