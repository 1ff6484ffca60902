"""Reference implementations of the jobs in DuckDB SQL over the source tables.

Each package keeps its queries in its ``sql`` folder. They share no code with the Spark jobs, so
comparing the results validates both.
"""

from importlib.resources import files

_SHARED_SQL_FILES = ("sources/sql/typed_feeds.sql", "layers/sql/star_schema.sql")


def with_shared_ctes(query: str) -> str:
    """Wrap ``query`` in a statement that defines the typed feeds and the star schema as CTEs."""
    ctes = ",\n".join(
        files("filmstrata").joinpath(path).read_text("utf-8").strip()
        for path in _SHARED_SQL_FILES
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query.strip()}\n)"


def load_sql(package: str, name: str) -> str:
    """Load ``<package>/sql/<name>.sql`` and prepend the shared CTEs."""
    return with_shared_ctes(
        files("filmstrata").joinpath(package, "sql", f"{name}.sql").read_text("utf-8")
    )
