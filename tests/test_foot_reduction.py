"""The data reductions of foot traffic that run together."""

from prepkit.plans import foot
from prepkit.sources.tables import FOOT_COUNTS, schema_of


def test_repeated_deliveries_are_removed_once_for_all_reductions(spark, tmp_path, monkeypatch):
    columns = ", ".join(f"(id * {i + 3}) % {40 + i} AS {c}" for i, c in enumerate(FOOT_COUNTS))
    rows = spark.sql(
        f"SELECT id AS record_id, 'c' AS cell_id, 'd' AS district, now() AS observed_at, now() AS loaded_at, {columns} FROM range(3000)"
    )
    rows = rows.union(rows.filter("record_id < 100")).to(schema_of("foot_traffic"))
    rows.write.parquet(f"{tmp_path}/foot_traffic.parquet")
    reads = []
    records = foot.records
    monkeypatch.setattr(foot, "records", lambda *args: reads.append(1) or records(*args))
    found = foot.foot_traffic_reduction(spark, str(tmp_path)).toPandas()
    assert len(reads) == 1
    by = found.groupby("method")
    assert by["records"].sum()["exact"] == 2000 and by["records"].sum()["histogram"] == 3000
    assert 1990 <= by["records"].sum()["cluster_sample"] <= 2000 and by["records"].sum()["histogram_sample"] <= 2000
    drawn = found.dropna(subset="record_id")
    assert not drawn.duplicated(["method", "record_id"]).any()
