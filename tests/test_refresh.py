from pathlib import Path

import pytest
from pyspark.sql import functions as F

from filmstrata.layers import gold
from tests.support import bag

FIRST_TITLE = (7.5, 200, '"Open quote', "One", 0, None, 90, "movie", 2010)
SERVED_FACT = bag(
    [
        *(
            ("tt1", "nm1", profession, genre, *FIRST_TITLE)
            for profession in ("actor", "writer")
            for genre in ("Drama", "Comedy")
        ),
        (
            "tt2",
            None,
            None,
            "Drama",
            None,
            None,
            "Two",
            "Two",
            0,
            None,
            None,
            "short",
            None,
        ),
    ]
)


def test_outer_facts_keep_titles_and_people_with_null_arrays(odd, layer):
    gold.load_gold(odd, layer, ["fact_final"], outer=True)
    assert (
        odd.titles.select("tconst")
        .subtract(layer.read("fact_final").select("tconst"))
        .isEmpty()
    )
    assert (
        odd.people.select("nconst")
        .subtract(layer.read("fact_people_related").select("nconst"))
        .isEmpty()
    )
    assert not odd.titles.where(F.col("genres").isNull()).isEmpty()
