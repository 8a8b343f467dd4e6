"""Extract the registry from its database, save it as named datasets, and export it to CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators.columns import (
    drop_columns,
    find_columns,
    move_first,
    rename_column,
)
from caseload.operators.staging import spread
from caseload.sources.catalog import ColumnCatalog
from caseload.sources.database import Statement, tidy_extract
from caseload.sources.datasets import DatasetStore
from caseload.sources.exports import read_csv, write_csv
from caseload.sources.tables import read_table


def registry_database_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: Statement | None = None,
) -> DataFrame:
    """Save the registry, with birth dates parsed, as the ``registry`` dataset and return its main columns.

    Reads from the database statement ``source`` if given, otherwise from the table in ``data_dir``.
    """
    raw_df = source.read(spark) if source else _read_treatments(spark, data_dir)
    store = DatasetStore.at(spark, out_dir)
    store.save("registry", tidy_extract(raw_df, parse_dates=["dt_birth"]))
    id_cols = ("treatment_id", "patient_id", "center_id")
    return store.load("registry").select(
        *id_cols,
        "dt_start_treat",
        "dt_birth",
        "entered_at",
        "num_age",
        "cat_referral",
        "remark"
    )


def dataset_catalog_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reset the column catalog, save and register the working datasets, and return the catalog entries.

    The last step overwrites ``all`` without the remark and product flag columns, which removes their entries.
    """
    treatments = _read_treatments(spark, data_dir)
    identified = treatments.filter(F.col("patient_id").isNotNull())
    catalog = ColumnCatalog(DatasetStore.at(spark, out_dir))
    catalog.reset()
    catalog.save("all", treatments)
    catalog.save("profiles", read_table(spark, data_dir, "patient_profiles"))
    catalog.save("identified", rename_column(identified, "num_age", "age_stated"))
    catalog.save(
        "all",
        drop_columns(
            treatments, ["remark", *find_columns(treatments, prefix="bin_prod_")]
        ),
    )
    return catalog.entries()


def registry_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the registry as ``registry_csv`` with decimal commas and return selected columns as written."""
    treatments = move_first(_read_treatments(spark, data_dir), "treatment_id")
    export_dir = (
        DatasetStore.at(spark, out_dir)
        .dataset("registry_csv")
        .publish(partial(write_csv, treatments))
    )
    preview_cols = (
        "dt_start_treat",
        "num_age",
        "num_age_first_use",
        "ord_education",
        "cat_nationality",
        "remark",
    )
    return read_csv(spark, export_dir, treatments.columns).select(
        F.col("treatment_id").cast("bigint"), *preview_cols
    )


def _read_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "treatments"), "treatment_id")
