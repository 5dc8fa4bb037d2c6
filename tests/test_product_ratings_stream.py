from pyspark.sql import functions as F
import pytest

from cobble.streaming import product_ratings as p
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("data", ["sf01", "odd"])
def test_stream_equals_the_table_read_at_once(spark, data, request):
    base = request.getfixturevalue(data)
    assert_matches_sql(p.product_ratings_stream(spark, base), base, p.PRODUCT_RATINGS_STREAM_SQL)


def test_late_and_repeated_ratings_across_restarts(spark, odd, tmp_path):
    """The newest ratings arrive first, and some of them again after a restart."""
    ratings = spark.read.parquet(f"{odd}/ratings.parquet")
    times = sorted(r.rated_at for r in ratings.collect() if r.rated_at)
    middle = times[len(times) // 2]
    new = ratings.filter(F.col("rated_at") >= F.lit(middle))
    waves = [new, ratings.exceptAll(new), new.limit(20)]
    for i, wave in enumerate(waves):
        wave.repartition(3).write.parquet(f"{tmp_path}/in/wave={i}")
        p.take_ratings(spark, f"{tmp_path}/in/wave=*/*.parquet", f"{tmp_path}/out", f"{tmp_path}/state", files_per_batch=2)
    assert_matches_sql(p.product_totals(spark, f"{tmp_path}/out"), odd, p.PRODUCT_RATINGS_STREAM_SQL)
