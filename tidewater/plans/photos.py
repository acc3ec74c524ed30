"""Photo search jobs: scan the archive, pick baseline vectors, vote-match faces, export list, 2-D view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import vectors
from tidewater.session import materialize, work_dir
from tidewater.sources.tables import Tables


def photo_file_scan(spark: SparkSession, root: str) -> DataFrame:
    return vectors.scan_photos(Tables(spark, root).photo_faces)


def baseline_vectors(spark: SparkSession, root: str) -> DataFrame:
    return vectors.baseline_vectors(Tables(spark, root).reference_faces)


def face_vote_match(spark: SparkSession, root: str, tolerance: float = 0.6) -> DataFrame:
    t = Tables(spark, root)
    faces = t.photo_faces
    return vectors.vote_match(faces, vectors.scan_photos(faces), vectors.baseline_vectors(t.reference_faces),
                              tolerance)


def photo_match_manifest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The export list of the photo search, written as the table ``manifest`` under ``out_dir``."""
    path = f"{out_dir or work_dir(spark, 'photo-search')}/manifest"
    vectors.match_manifest(materialize(face_vote_match(spark, root))).write.parquet(path)
    return spark.read.parquet(path)


def face_projection_2d(spark: SparkSession, root: str) -> DataFrame:
    return vectors.project_2d(Tables(spark, root).photo_faces)
