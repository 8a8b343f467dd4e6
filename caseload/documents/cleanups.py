"""Per-entity transformations applied to documents between download and storage."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from caseload.functions.dates import parse_short_date
from caseload.functions.text import digits_only, strip

ORGANISATIONS = "organisations"


class DerivedField(NamedTuple):
    """A computed field: its function, and the paths and common SQL type of its source fields."""

    function: Callable[..., Column]
    sources: tuple[str, ...]
    source_type: str = "array<string>"


@dataclass(frozen=True)
class CleanupSpec:
    """The transformations for one entity's documents. Nested fields use dotted paths.

    ``derived`` defines computed fields, ``renamed`` maps source names to target names, and ``padded`` lists the
    string fields to trim. Mappings don't declare which fields are arrays, so ``lists`` identifies them by
    source name.
    """

    derived: Mapping[str, DerivedField] = field(default_factory=dict)
    renamed: Mapping[str, str] = field(default_factory=dict)
    padded: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ()
    lists: tuple[str, ...] = ()

    @property
    def inputs(self) -> dict[str, str]:
        """The source fields that the derived fields depend on, mapped to their SQL types."""
        return {
            path: source_type
            for _, sources, source_type in self.derived.values()
            for path in sources
        }

    def apply(self, documents: DataFrame) -> DataFrame:
        """Transform a DataFrame that has one column per source field. Null structs stay null."""
        updates = {
            name: _strip_field(documents, name)
            for name in self.padded
            if name in documents.columns
        }
        for path, (function, sources, _) in self.derived.items():
            value = function(*map(F.col, sources))
            name, _, nested_path = path.partition(".")
            updates[name] = (
                updates.get(name, F.col(name)).withField(nested_path, value)
                if nested_path
                else value
            )
        for path in self.dropped:
            name, _, nested_path = path.partition(".")
            if nested_path:
                updates[name] = updates.get(name, F.col(name)).dropFields(nested_path)
        return (
            documents.withColumns(updates)
            .drop(*self.dropped)
            .withColumnsRenamed(dict(self.renamed))
        )


def get_cleanup_spec(entity: str) -> CleanupSpec:
    """Return the entity's cleanup spec, or a no-op spec if it has none."""
    return _CLEANUP_SPECS.get(entity, CleanupSpec())


def _strip_field(documents: DataFrame, name: str) -> Column:
    is_array = isinstance(documents.schema[name].dataType, ArrayType)
    return F.transform(name, strip) if is_array else strip(F.col(name))


def _build_location(lat: Column, lon: Column) -> Column:
    """Build a location struct, or null if both coordinates are null. Named fields avoid lat/lon order ambiguity."""
    return F.when(
        lat.isNotNull() | lon.isNotNull(), F.struct(lat.alias("lat"), lon.alias("lon"))
    )


def _extract_short_ids(objects: Column) -> Column:
    return objects["id"].try_cast("array<smallint>")


def _extract_digits(numbers: Column) -> Column:
    return F.transform(numbers, digits_only)


def _concat_arrays(*lists: Column) -> Column:
    return F.flatten(F.array_compact(F.array(*lists)))


# Organisation field renames, from source name to target name.
_ORGANISATION_RENAMED_FIELDS = {
    "nameOfficialFr": "nameFr",
    "nameOfficialNl": "nameNl",
    "nameAlternativeFr": "otherNameFr",
    "nameAlternativeNl": "otherNameNl",
    "nameFormerFr": "oldNameFr",
    "nameFormerNl": "oldNameNl",
    "descriptionFr": "missionFr",
    "descriptionNl": "missionNl",
    "permanencyFr": "openingHoursFr",
    "permanencyNl": "openingHoursNl",
    "remarkFr": "commentFr",
    "remarkNl": "commentNl",
    "langStatus": "language",
    "websiteOfficialFr": "websiteFr",
    "websiteOfficialNl": "websiteNl",
    "websiteBelgianOfficialJournalFr": "boJournalUrlFr",
    "websiteBelgianOfficialJournalNl": "boJournalUrlNl",
}

# Organisation source fields that are obsolete or replaced by derived fields.
_ORGANISATION_DROPPED_FIELDS = (
    "address.id",
    "address.lat",
    "address.lon",
    "address.postalCodeFr",
    "address.postalCodeNl",
    "address.x",
    "address.y",
    "categories",
    "categoriesObject",
    "legalStatus",
    "pmRp",
    "sectorsObjects",
    "startDate",
    "type",
    "websiteInfoFr",
    "websiteInfoNl",
    "websiteUnofficialFr",
    "websiteUnofficialNl",
)

_ORGANISATION_LIST_FIELDS = (
    "email",
    "nameAlternative",
    "nameFormer",
    "websiteOfficial",
    "websiteBelgianOfficialJournal",
)

_CLEANUP_SPECS = {
    ORGANISATIONS: CleanupSpec(
        derived={
            "address.location": DerivedField(
                _build_location, ("address.lat", "address.lon"), "double"
            ),
            "categoryIds": DerivedField(
                _extract_short_ids, ("categoriesObject",), "array<struct<id: bigint>>"
            ),
            "companyNumber": DerivedField(_extract_digits, ("pmRp",)),
            "lastUpdate": DerivedField(parse_short_date, ("lastUpdate",), "string"),
            "otherWebsiteFr": DerivedField(
                _concat_arrays, ("websiteUnofficialFr", "websiteInfoFr")
            ),
            "otherWebsiteNl": DerivedField(
                _concat_arrays, ("websiteUnofficialNl", "websiteInfoNl")
            ),
            **{
                name: DerivedField(_extract_digits, (name,))
                for name in ("telFr", "telNl", "faxFr", "faxNl")
            },
        },
        renamed=_ORGANISATION_RENAMED_FIELDS,
        dropped=_ORGANISATION_DROPPED_FIELDS,
        lists=tuple(
            name + language
            for name in _ORGANISATION_LIST_FIELDS
            for language in ("Fr", "Nl")
        ),
    ),
    "accreditations": CleanupSpec(dropped=("agreementPower",)),
    "categories": CleanupSpec(
        dropped=("organisationsCount",),
        lists=("keywordsFr", "keywordsNl", "urlsFr", "urlsNl"),
    ),
    "languages": CleanupSpec(padded=("nameFr", "nameNl")),
}
