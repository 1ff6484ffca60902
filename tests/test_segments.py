import re

from filmstrata.learning.segments import build_genre_profiles
from filmstrata.operators.sizing import estimate_input_bytes
from filmstrata.workspace import materialize
from tests.support import bag, configured, get_query_plan


def test_genre_profile_partition_count_scales_with_input_size(spark, large):
    titles_df = spark.range(3).selectExpr(
        "string(id) tconst", "array(if(id = 0, 'Comedy', 'Drama')) genres"
    )
    credits_df = spark.range(6000).selectExpr(
        "string(id div 3) nconst", "string(id % 3) tconst"
    )
    titles_df = materialize(titles_df.coalesce(1), "titles")
    credits_df = materialize(credits_df, "credits")
    partition_counts = []
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(
                2 * estimate_input_bytes(credits_df)
            )
        },
    ):
        for input_df in (credits_df, credits_df.union(credits_df)):
            profiles_df = build_genre_profiles(input_df, titles_df, 3)
            partition_counts.append(
                set(
                    re.findall(
                        r"hashpartitioning\(tconst.*, (\d+)\), REPARTITION_BY_NUM",
                        get_query_plan(profiles_df),
                    )
                )
            )
            assert bag(profiles_df) == bag(
                (str(person_id), 3, (1 / 3, 2 / 3)) for person_id in range(2000)
            )
    assert partition_counts == [{"16"}, {"32"}]
