import pytest

from filmstrata.definitions import load_sql
from filmstrata.plans.analyses import ANALYSES, load_analyses
from tests.comparison import assert_matches_sql


def test_all_analyses_remain_readable_after_shared_network_cleanup(odd, layer):
    load_analyses(odd, layer)
    assert layer.tables() == sorted(ANALYSES)
    assert not any(layer.read(name).isEmpty() for name in ANALYSES)
    for name in ("distances", "influence_scores", "similar_movies"):
        assert_matches_sql(layer.read(name), load_sql("graph", name), odd.folder)


def test_rejects_unknown_analysis(odd, layer):
    with pytest.raises(ValueError, match="horoscopes"):
        load_analyses(odd, layer, ["horoscopes"])
