"""DataFrame -> DataFrame building blocks of the catalog, annotation, tagging and report jobs."""
