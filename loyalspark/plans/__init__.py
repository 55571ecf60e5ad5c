"""Runnable queries and jobs over a folder of tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from that folder and returns the result DataFrame; jobs also write their
outputs.
"""
