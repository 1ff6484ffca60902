import uuid

import pytest

from filmstrata.cli import main
from filmstrata.jobs import find_jobs
from filmstrata.sinks.targets import CatalogTarget
from filmstrata.sources.feeds import RATING_UPDATES
from tests.catalogue import START, write_delivery
from tests.support import bag, create_df


@pytest.fixture
def run(spark, tmp_path):
    """Yield a CLI runner for one lakehouse. Each call uses a unique database prefix to simulate a new session."""

    def run_command(*args: str) -> None:
        main(
            [
                *args,
                "--root",
                str(tmp_path / "house"),
                "--prefix",
                f"cli_{uuid.uuid4().hex}",
            ]
        )

    yield run_command
    spark.catalog.setCurrentDatabase("default")


def test_builds_updates_and_queries_lakehouse(spark, run, tmp_path, capsys):
    def query(layer: str, statement: str):
        output_path = str(tmp_path / uuid.uuid4().hex)
        run("sql", statement, "--layer", layer, "--output", output_path)
        return bag(spark.read.parquet(output_path))

    run(
        "refresh",
        "--deliveries",
        write_delivery(tmp_path / "in"),
        "--all-feeds",
        "--run-id",
        "first",
    )
    assert query("serving", "SELECT count(*), max(numVotes) FROM fact_final") == bag(
        [(5, 200)]
    )
    assert query("silver", "SELECT * FROM title_crew") == bag(
        [("tt1", ["nm2"], ["nm1"])]
    )

    updates_path = str(tmp_path / RATING_UPDATES.table)
    create_df(
        spark, RATING_UPDATES.delivered_schema, [("tt1", "8.0", "300", 1, START, START)]
    ).write.parquet(updates_path)
    run("catch-up", "--rating-updates", updates_path)
    assert query("gold", "SELECT count(*), max(numVotes) FROM fact_final") == bag(
        [(5, 300)]
    )

    run("refresh", "--stages", "serving", "--max-shrink", "0")
    assert query(
        "serving", "SELECT count(*), max(numVotes) FROM fact_title_related"
    ) == bag([(3, 300)])

    run("refresh", "--stages", "gold", "serving")
    assert query(
        "serving", "SELECT count(*), max(numVotes) FROM fact_title_related"
    ) == bag([(3, 300)])

    run("marts", "--only", "genre_summary")
    assert query("marts", "SELECT titles, votes FROM genre_summary") == bag(
        [(2, 300), (1, 300)]
    )

    run("analyses", "--only", "vote_quantiles")
    assert query(
        "analyses", "SELECT DISTINCT titleType, votes_estimate FROM vote_quantiles"
    ) == bag([("movie", 300)])

    with pytest.raises(SystemExit, match="failed checks: crew_mismatches$"):
        run(
            "check",
            "--only",
            "header_faults",
            "--fail-on",
            "header_faults",
            "crew_mismatches",
        )

    run("stream", "daily_genre_activity", "--landing", str(tmp_path))
    assert query("gold", "SELECT genre, updates FROM daily_genre_activity") == bag(
        [("Drama", 1), ("Comedy", 1)]
    )

    run("inventory", "--rows", "500")
    assert "people_known_for_title" in capsys.readouterr().out

    run("refresh", "--stages", "silver")
    assert query("silver", "SELECT * FROM title_ratings WHERE tconst = 'tt1'") == bag(
        [("tt1", 7.5, 200)]
    )


def test_publishes_star_schema_to_external_database(spark, run, tmp_path):
    database = CatalogTarget.embedded(spark)
    serving_args = [
        "--serve-to",
        f"{database.catalog}.{database.namespace}",
        "--upper-case",
    ]
    run(
        "refresh",
        "--deliveries",
        write_delivery(tmp_path / "in"),
        "--outer",
        *serving_args,
    )
    assert bag(database.read("fact_final").select("tconst")) == {
        ("tt1",): 4,
        ("tt2",): 1,
        ("tt3",): 1,
    }


def test_feed_files_are_ingested_once_across_sessions(spark, run, tmp_path):
    for batch in ("first", "second"):
        write_delivery(
            tmp_path / "in" / batch, {"title_ratings": [(batch, "7.5", "10")]}
        )
        run("ingest", "title_ratings", "--landing", str(tmp_path / "in"))
    run(
        "sql",
        "SELECT * FROM title_ratings",
        "--layer",
        "silver",
        "--output",
        str(tmp_path / "out"),
    )
    assert bag(spark.read.parquet(str(tmp_path / "out"))) == bag(
        [("first", 7.5, 10), ("second", 7.5, 10)]
    )


def test_job_runs_on_extracts_and_does_not_overwrite_output(spark, odd, tmp_path):
    args = [
        "run",
        "genre_names",
        "--extracts",
        odd.folder,
        "--output",
        str(tmp_path / "genres"),
    ]
    main(args)
    assert ("Comedy",) in bag(spark.read.parquet(str(tmp_path / "genres")))
    with pytest.raises(Exception, match="already exists"):
        main(args)


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(find_jobs())
    assert descriptions["gold_dim_titles"] == "The title dimension."
    assert not {"stored_gold", "read_lines"} & set(descriptions)


@pytest.mark.parametrize(
    "arguments",
    [["refresh"], ["run", "unknown", "--extracts", "x"], ["sql", "1", "--conf", "x"]],
)
def test_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
