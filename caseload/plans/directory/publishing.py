"""Directory publishing jobs: label lookups, category counts, search keys and exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.documents.organisations import ARRIVAL_ORDER, KEY
from caseload.functions.text import keyword, sanitize
from caseload.operators.joins import lookup_join, translate_code_list
from caseload.operators.keyed import last_per_key
from caseload.operators.reshape import (
    union_with_source,
    unpivot_columns,
    explode_parallel_arrays,
)
from caseload.sources.datasets import DatasetStore
from caseload.sources.exports import read_json_lines, write_json_lines
from caseload.sources.tables import read_table


def organisation_lookup_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each current organisation's legal status and category ids to labels, and count unknown categories."""
    current_df = _read_current_organisations(spark, data_dir, "legal_status_id")
    titles_df = read_table(spark, data_dir, "categories").select(
        "category_id", "title_fr"
    )
    statuses_df = read_table(spark, data_dir, "legal_statuses").select(
        "legal_status_id",
        F.col("label_fr").alias("legal_status_fr"),
        F.col("label_nl").alias("legal_status_nl"),
    )
    enriched_df = translate_code_list(
        current_df,
        "org_id",
        "category_ids",
        titles_df,
        "category_titles_fr",
        "unknown_categories",
    )
    return lookup_join(enriched_df, statuses_df, ["legal_status_id"]).select(
        "org_id",
        "doc_seq",
        "legal_status_fr",
        "legal_status_nl",
        "category_titles_fr",
        "unknown_categories",
    )


def organisations_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current organisations, those with an interpreter, and distinct postal codes per category."""
    current_df = _read_current_organisations(
        spark, data_dir, "is_interpreting", "address.zip_code"
    )
    counts_df = (
        current_df.withColumn(
            "category_id", F.explode(F.array_distinct("category_ids"))
        )
        .groupBy("category_id")
        .agg(
            F.count("*").alias("n_organisations"),
            F.count_if("is_interpreting").alias("n_interpreting"),
            F.count_distinct("zip_code").alias("n_zip_codes"),
        )
    )
    categories_df = read_table(spark, data_dir, "categories").select(
        "category_id", "title_fr"
    )
    return categories_df.join(counts_df, "category_id", "left").fillna(0)


def organisation_names_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize the official names into codes, upper-casing the French name and preserving the Dutch name's case."""
    return read_table(spark, data_dir, "organisations").select(
        "doc_seq",
        sanitize(F.col("name_official_fr")).alias("code_fr"),
        sanitize(F.col("name_official_nl"), upper=False).alias("code_nl"),
    )


def keyword_subfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per keyword field value; values over the length limit are dropped, not truncated."""
    text_cols = ("access_fr", "access_nl", "lang_status")
    array_cols = ("keywords_fr", "keywords_nl")
    organisations_df = read_table(spark, data_dir, "organisations").select(
        F.col("doc_seq").alias("row_id"),
        *[F.array(name).alias(name) for name in text_cols]
    )
    categories_df = read_table(spark, data_dir, "categories").withColumnRenamed(
        "category_id", "row_id"
    )
    unpivoted_dfs = {
        "organisations": unpivot_columns(organisations_df, ["row_id"], text_cols),
        "categories": unpivot_columns(categories_df, ["row_id"], array_cols),
    }
    exploded_df = union_with_source(unpivoted_dfs, "entity").select(
        "entity", "row_id", "column_name", F.posexplode("col_value")
    )
    return exploded_df.select(
        "entity",
        "row_id",
        F.col("column_name").alias("field_name"),
        (F.col("pos") + 1).alias("element_no"),
        keyword(F.col("col")).alias("keyword"),
    ).dropna(subset=["keyword"])


def phone_lists_explode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode the French and Dutch phone arrays by position; save length mismatches as ``uneven_phone_lists``."""
    passthrough_cols = ("org_id", "name_official_fr")
    array_cols = ("tel_fr", "tel_nl")
    phones = explode_parallel_arrays(
        read_table(spark, data_dir, "organisations").select(
            "doc_seq", *passthrough_cols, *array_cols
        ),
        array_cols,
    )
    DatasetStore.at(spark, out_dir).save("uneven_phone_lists", phones.uneven)
    return phones.rows.select("doc_seq", "element_no", *passthrough_cols, *array_cols)


def directory_json_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all organisation rows as ``organisations_json``, and return selected fields read back from the export."""
    organisations_df = read_table(spark, data_dir, "organisations")
    export_dir = (
        DatasetStore.at(spark, out_dir)
        .dataset("organisations_json")
        .publish(partial(write_json_lines, organisations_df))
    )
    output_cols = (
        "doc_seq",
        "fetched_at",
        "org_id",
        "name_official_fr",
        "description_fr",
        "tel_fr",
        "categories_object",
    )
    return read_json_lines(spark, export_dir, organisations_df.schema).select(
        *output_cols,
        F.col("address").isNotNull().alias("has_address"),
        "address.zip_code"
    )


def _read_current_organisations(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read ``category_ids`` and the given columns from each organisation's latest version, without validation."""
    versions_df = read_table(spark, data_dir, "organisations").filter(
        F.col("org_id").isNotNull()
    )
    selected_df = versions_df.select(
        *KEY,
        *ARRIVAL_ORDER,
        F.col("categories_object.id").alias("category_ids"),
        *columns
    )
    return last_per_key(selected_df, KEY, ARRIVAL_ORDER)
