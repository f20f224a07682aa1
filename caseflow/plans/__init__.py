"""End-to-end jobs: each reads the tables of a data folder and composes operators.

Every public function here takes ``(spark, data_dir)`` and returns a
DataFrame; jobs that write (processed logs, feature tables, models,
snapshots) write below the session's shared work folder, see
:func:`caseflow.workspace.work_dir`.
"""
