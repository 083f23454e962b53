"""Tables and views that tests leave in the session."""


def drop_catalog(spark):
    """Take the tables and views of the layers out of the session."""
    for namespace in ("mart", "warehouse", "staging"):
        spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")
