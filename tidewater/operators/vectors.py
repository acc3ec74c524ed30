"""Photo search on face vectors: file scan, baseline vectors, majority-vote matching, 2-D projection.

The baseline (one vector per reference photo) is small by construction; its size is
checked and it is shipped with the tasks as a constant, so matching is one pass over the
archive with a fixed amount of work per face and no join.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize

IMAGE_NAME = r"(?i)\.(jpg|jpeg|png)"
MAX_BASELINE = 100_000
#: A photo matches if one of its faces is close to more than this share of the baseline.
MATCHING_SHARE = 0.5


def named_as_image(faces: DataFrame) -> DataFrame:
    """Rows whose file name contains an image extension (any case, no end anchor), with ``file_name``."""
    return (faces.withColumn("file_name", F.substring_index(F.col("path"), "/", -1))
            .where(F.col("file_name").rlike(IMAGE_NAME)))


def scan_photos(faces: DataFrame) -> DataFrame:
    """Distinct archive photos among the rows, told by their file names."""
    return named_as_image(faces.select("photo_id", "path").distinct())


def baseline_vectors(reference: DataFrame) -> DataFrame:
    """One vector per baseline photo: its first detected face (smallest face number)."""
    faces = reference.where(F.col("vector").isNotNull())
    first = faces.groupBy("photo_id").agg(F.min(F.struct("face_no", "path", "vector")).alias("f"))
    return first.select("photo_id", F.col("f.path").alias("path"), F.col("f.vector").alias("vector"))


def close_share(baseline: DataFrame, tolerance: float) -> Column:
    """The share of baseline vectors within ``tolerance`` of the column ``vector``; null without a vector.

    The baseline is small by construction (one vector per reference photo); after a size check it
    travels with the tasks as a constant, so faces are judged where they are read, without a join.
    """
    n_base = baseline.count()
    if n_base > MAX_BASELINE:
        raise ValueError(f"baseline has {n_base} vectors; more than {MAX_BASELINE} is not supported")
    share = F.lit(0.0)
    if n_base:
        base = F.lit([[float(x) for x in r["vector"]] for r in baseline.select("vector").collect()])
        vec = F.transform(F.col("vector"), lambda x: x.cast("double"))
        limit = F.lit(tolerance * tolerance)
        share = F.size(F.filter(base.cast("array<array<double>>"), lambda b: F.aggregate(
            F.zip_with(vec, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, v: a + v) <= limit)) / F.lit(float(n_base))
    return F.when(F.col("vector").isNotNull(), share)


def vote_match(faces: DataFrame, photos: DataFrame, baseline: DataFrame, tolerance: float = 0.6,
               share: float = MATCHING_SHARE) -> DataFrame:
    """Per scanned photo: best share of baseline vectors within ``tolerance`` over its faces, face count,
    and whether the best share is strictly above ``share``.

    Each face becomes one number before anything is shuffled; copies of a face count once.
    """
    judged = (faces.where(F.col("vector").isNotNull())
              .select("photo_id", "face_no", close_share(baseline, tolerance).alias("share"))
              .groupBy("photo_id", "face_no").agg(F.max("share").alias("share")))
    per_photo = judged.groupBy("photo_id").agg(F.max("share").alias("best_share"),
                                               F.count(F.lit(1)).cast("int").alias("n_faces"))
    out = photos.select("photo_id", "path").join(per_photo, "photo_id", "left")
    return out.select("photo_id", "path", F.coalesce("n_faces", F.lit(0)).alias("n_faces"), "best_share",
                      F.coalesce(F.col("best_share") > F.lit(share), F.lit(False)).alias("matched"))


def sequential_index(df: DataFrame, order, name: str = "seq") -> DataFrame:
    """Number rows 0, 1, 2 … in ``order`` (a column name or a list of columns) without one big task.

    Rows are range-partitioned on the ordering; each partition's row count gives its offset
    (a table with one row per partition), and rows are numbered within their partition.
    """
    cols = [F.col(order)] if isinstance(order, str) else [F.col(c) if isinstance(c, str) else c for c in order]
    n = max(df.sparkSession.sparkContext.defaultParallelism, 1)
    # written once: two range exchanges of the same rows may sample different bounds
    parted = materialize(df.repartitionByRange(n, *cols).withColumn("_pid", F.spark_partition_id()))
    counts = parted.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*cols)) - 1
    return (parted.withColumn("_local", local).join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("long")).drop("_pid", "_local", "_off"))


def match_manifest(matches: DataFrame) -> DataFrame:
    """Matched photos numbered from 0 by photo id, with their export file names."""
    hits = matches.where(F.col("matched")).select("photo_id", "path")
    seq = sequential_index(hits, "photo_id")
    return seq.select("seq", "photo_id", "path",
                      F.concat(F.lit("saved_file_"), F.col("seq").cast("string"), F.lit(".png")).alias("out_name"))


def project_2d(faces: DataFrame) -> DataFrame:
    """Centred face vectors projected on their two leading principal axes (MLlib PCA)."""
    rows = faces.where(F.col("vector").isNotNull()).select(
        "photo_id", "face_no", array_to_vector(F.col("vector").cast("array<double>")).alias("v"))
    centred = StandardScaler(inputCol="v", outputCol="c", withMean=True, withStd=False).fit(rows).transform(rows)
    pca = PCA(k=2, inputCol="c", outputCol="p").fit(centred)
    out = pca.transform(centred).withColumn("p", vector_to_array("p"))
    return out.select("photo_id", "face_no", F.col("p")[0].alias("x"), F.col("p")[1].alias("y"))
