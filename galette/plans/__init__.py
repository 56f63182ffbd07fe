"""Whole jobs over a folder of input tables.

Every query function takes ``(spark, tables_dir)``, reads the tables it
needs with declared schemas and returns a DataFrame.  Jobs that write
outputs take an output folder too and have a command-line entry point
(``python -m galette.plans.<module> <job> --tables DIR --out DIR``).
"""
