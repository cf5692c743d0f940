"""DataFrame -> DataFrame building blocks used by the jobs in ``tidemill.plans``."""
