"""Extract projections: each snapshot table reshaped into the columns a served table takes.

Every function is one narrow ``select``: no shuffle, full column pruning at the scan.
Blank text becomes NULL outside the key (and outside columns that pass through as stored).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.normalise import project

ENTITY_COLUMNS = [
    "entity", "name", "entry_date", "start_date", "end_date", "dataset", "json",
    "organisation_entity", "prefix", "reference", "typology", "geojson", "geometry", "point", "quality",
]

OLD_ENTITY_COLUMNS = ["old_entity", "entity", "entry_date", "start_date", "end_date", "status", "notes", "dataset"]

ORGANISATION_COLUMNS = [
    "organisation", "name", "combined_authority", "entry_date", "start_date", "end_date", "entity",
    "local_authority_type", "official_name", "region", "statistical_geography", "website",
]

TYPOLOGY_COLUMNS = ["name", "description", "entry_date", "start_date", "end_date", "plural", "text", "wikidata", "wikipedia"]
TERM_TEXT_COLUMNS = ["text", "entry_date", "start_date", "end_date"]

LOOKUP_COLUMNS = [
    "entity", "prefix", "reference", "entry_date", "start_date", "end_date",
    "endpoint", "organisation", "resource", "entry_number",
]


def export_entity(snapshot_entity: DataFrame) -> DataFrame:
    """Entity extract of every dataset snapshot: ``source`` plus the fifteen served columns."""
    cols = [("source", "source")] + [(c, c) for c in ENTITY_COLUMNS]
    return project(snapshot_entity, cols, keep={"source", "entity"})


def export_old_entity(snapshot_old_entity: DataFrame, with_source: bool = False) -> DataFrame:
    """Retired-id extract: ``dataset`` is stamped with the snapshot (source) name.

    ``old_entity`` and ``entity`` pass through as stored, so ``entity`` keeps ''.
    ``with_source`` keeps the snapshot name as a last column, to split extracts by it.
    """
    cols = [(c, c) for c in OLD_ENTITY_COLUMNS if c != "dataset"] + [("dataset", "source")]
    if with_source:
        cols.append(("source", "source"))
    return project(snapshot_old_entity, cols, keep={"old_entity", "entity", "source"})


def export_organisation(organisation: DataFrame) -> DataFrame:
    return project(organisation, [(c, c) for c in ORGANISATION_COLUMNS], keep={"organisation"})


def _terms(spec_term: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    rows = spec_term.where(F.col("kind") == F.lit(kind))
    return project(rows, [(kind, "term")] + [(c, c) for c in columns], keep={kind})


def export_typology(spec_term: DataFrame) -> DataFrame:
    return _terms(spec_term, "typology", TYPOLOGY_COLUMNS)


def export_attribution(spec_term: DataFrame) -> DataFrame:
    return _terms(spec_term, "attribution", TERM_TEXT_COLUMNS)


def export_licence(spec_term: DataFrame) -> DataFrame:
    return _terms(spec_term, "licence", TERM_TEXT_COLUMNS)


def export_lookup(snapshot_lookup: DataFrame) -> DataFrame:
    """Lookup extract numbered by the stored row id (never by a generated id)."""
    cols = [("id", "rowid")] + [(c, c) for c in LOOKUP_COLUMNS]
    return project(snapshot_lookup, cols, keep={"id", "entity"})


def _nullif_list(cols: list[str], keep: set[str], rename: dict[str, str] | None = None) -> str:
    rename = rename or {}
    out = []
    for c in cols:
        src = rename.get(c, c)
        out.append(f"{src} AS {c}" if c in keep else f"nullif({src}, '') AS {c}")
    return ", ".join(out)


# Reference SQL for the extracts, written for DuckDB over the raw tables as views.
EXPORT_ENTITY_SQL = (
    "SELECT source, " + _nullif_list(ENTITY_COLUMNS, {"entity"}) + " FROM snapshot_entity"
)
EXPORT_OLD_ENTITY_SQL = (
    "SELECT " + _nullif_list(OLD_ENTITY_COLUMNS, {"old_entity", "entity"}, {"dataset": "source"})
    + " FROM snapshot_old_entity"
)
EXPORT_ORGANISATION_SQL = "SELECT " + _nullif_list(ORGANISATION_COLUMNS, {"organisation"}) + " FROM organisation"
EXPORT_TYPOLOGY_SQL = (
    "SELECT term AS typology, " + _nullif_list(TYPOLOGY_COLUMNS, set()) + " FROM spec_term WHERE kind = 'typology'"
)
EXPORT_ATTRIBUTION_SQL = (
    "SELECT term AS attribution, " + _nullif_list(TERM_TEXT_COLUMNS, set()) + " FROM spec_term WHERE kind = 'attribution'"
)
EXPORT_LICENCE_SQL = (
    "SELECT term AS licence, " + _nullif_list(TERM_TEXT_COLUMNS, set()) + " FROM spec_term WHERE kind = 'licence'"
)
EXPORT_LOOKUP_SQL = (
    "SELECT rowid AS id, " + _nullif_list(LOOKUP_COLUMNS, {"entity"}) + " FROM snapshot_lookup"
)
