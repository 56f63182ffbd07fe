"""galette: image-catalog ingestion, annotation and preference analytics on Spark.

The library turns a pastry knowledge graph, recorded image downloads, an
image folder, JSON sidecar records and user tag / favourite events into typed
DataFrames: a labelled image catalog, per-image annotations (EXIF,
orientation, dominant colours, tags), collection statistics and per-user
preference profiles.

Layout:

* ``sources``   readers and writers for the raw tables, folders and sidecars
* ``functions`` column expressions and small per-row helpers (PNG, EXIF, k-means)
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     whole jobs over a folder of input tables, each runnable on its own
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
