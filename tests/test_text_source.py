import os

from reelstats.sources.lines import read_text_lines


def test_line_numbers_across_splits(spark, scratch):
    path = os.path.join(scratch, "big.txt")
    n = 20000
    with open(path, "w", newline="") as fh:
        fh.write("\r\n".join(f"line {i}" for i in range(1, n + 1)))
    with open(os.path.join(scratch, "small.txt"), "w") as fh:
        fh.write("a\nb\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_text_lines(spark, scratch)
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = sorted((r["line_no"], r["value"]) for r in rows if r["file"].endswith("/big.txt"))
    assert big == [(i, f"line {i}") for i in range(1, n + 1)]
    assert sorted((r["line_no"], r["value"]) for r in rows if r["file"].endswith("/small.txt")) == [(1, "a"), (2, "b")]
