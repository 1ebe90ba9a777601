"""Predefined queries over a directory of claims tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Those that run a job
write its outputs to a new directory under ``spark.checkpoint.dir``; call the job in
``lossrun.plans`` or ``lossrun.streaming`` directly to choose the output directory.

Each ``*_sql`` module holds the equivalent DuckDB SQL, and the tests compare the results.
"""
