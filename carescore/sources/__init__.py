"""Raw source tables: declared schemas, checked reads and the intake profile."""

from carescore.sources.readers import SourceSchemaError, Sources, load_sources, read_source
from carescore.sources.schemas import SCORING_SOURCES, SOURCE_SCHEMAS

__all__ = ["SCORING_SOURCES", "SOURCE_SCHEMAS", "SourceSchemaError", "Sources", "load_sources", "read_source"]
