"""End-to-end jobs that read a directory of input tables and return a result.

Every public function here is called as ``job(spark, data_dir)`` and returns a DataFrame. Further
arguments are optional and have the same meaning in every job:

``as_of``
    The point in time at which the job is evaluated.
``work_dir``
    The directory for the job's tables and checkpoints. Rerunning with the same directory resumes
    the job; if omitted, the job starts from scratch under ``spark.checkpoint.dir``.
``every``
    For streaming jobs: the trigger interval at which to keep polling for new files. If omitted,
    the job stops once it has processed all available data.
"""

from datetime import UTC, datetime

# Default reporting time for the jobs: the end of the ingested history.
DEFAULT_AS_OF = datetime(2025, 3, 17, tzinfo=UTC)
