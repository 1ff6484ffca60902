"""DuckDB SQL reference implementations of the corpus queries, to the extent that SQL can express them."""

from importlib.resources import files


def load_corpus_sql(name: str) -> str:
    """Read the SQL statement in ``sql/<name>.sql``."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")
