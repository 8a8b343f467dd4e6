"""Shared definitions for the profile jobs: feature columns, modelling years and French cluster report metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.clustering.points import CATEGORY, Population
from caseload.clustering.report import ReportLine
from caseload.functions.basics import null_as_false
from caseload.sources.tables import read_table

MODELLING_YEARS = (2014, 2016)

# Social questions as (column prefix, report section, answers). Each answer is a 0/1 flag column.
SOCIAL_QUESTIONS = (
    ("lvn_with_whom_", "Vit (avec)", ("alone", "partner", "parents", "others")),
    ("lvn_where_", "Vit (où)", ("home", "changing", "street", "institution")),
    ("income_", "Travail (revenu)", ("wage", "benefit", "welfare", "none")),
    ("labour_", "Travail (occupation)", ("employed", "jobless", "inactive")),
)
SOCIAL_FLAGS = tuple(
    prefix + answer for prefix, _, answers in SOCIAL_QUESTIONS for answer in answers
)
FEATURES = (
    "age_num",
    "sex_bin",
    "education_level_ord",
    "count_prods_num",
    "freq_use_ord",
    *SOCIAL_FLAGS,
)

# Report metrics in display order, with their French sections and labels.
REPORT_METRICS = (
    ReportLine("Groupement", "(N)", "size"),
    ReportLine("Groupement", "(%)", "share"),
    ReportLine("Sexe", "Homme/Femme", "mean", "sex_bin"),
    ReportLine("Age", "Max", "max", "age_num"),
    ReportLine("Age", "75%", "q3", "age_num"),
    ReportLine("Age", "50%", "q2", "age_num"),
    ReportLine("Age", "25%", "q1", "age_num"),
    ReportLine("Age", "Min", "min", "age_num"),
    ReportLine("Age", "Moyenne", "mean", "age_num"),
    ReportLine("Age", "Ecart type", "deviation", "age_num"),
    ReportLine("Education", "Niveau", "mean", "education_level_ord"),
    ReportLine("Consommation", "Nb de produits", "mean", "count_prods_num"),
    ReportLine("Consommation", "Fréquence", "mean", "freq_use_ord"),
    *(
        ReportLine(section, a, "mean", prefix + a)
        for prefix, section, answers in SOCIAL_QUESTIONS
        for a in answers
    ),
)


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``patient_profiles`` table."""
    return read_table(spark, data_dir, "patient_profiles")


def build_patient_population(
    profiles_df: DataFrame, category_col: str | None = None, keep: Sequence[str] = ()
) -> Population:
    """Build the population of patients with no missing features, optionally grouped by ``category_col``."""
    return Population.of(profiles_df, "patient_id", FEATURES, category_col, keep)


def in_modelling_years() -> Column:
    """Return whether the treatment year is within the training period; a null year gives false."""
    return null_as_false(F.col("yr_treatment").between(*MODELLING_YEARS))


def patient_id() -> Column:
    """Return the ``row_id`` column aliased as ``patient_id``."""
    return F.col("row_id").alias("patient_id")


def alias_category(name: str) -> Column:
    """Alias the generic category column back to its source column name."""
    return F.col(CATEGORY).alias(name)


def vector_to_columns(vector_col: str, *names: str) -> list[Column]:
    """Extract the elements of a vector as named columns."""
    return [F.col(vector_col)[i].alias(name) for i, name in enumerate(names)]
