"""DataFrame -> DataFrame building blocks of the jobs in ``quarry.plans``."""
