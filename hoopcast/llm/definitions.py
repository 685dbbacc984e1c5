"""DuckDB SQL reference implementations of two jobs, used by the tests to verify their output."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

ARCHIVED_PAGES_SQL = (_SQL_DIR / "archived_pages.sql").read_text(encoding="utf-8")
SIMILAR_DOCUMENTS_SQL = (_SQL_DIR / "similar_documents.sql").read_text(encoding="utf-8")
