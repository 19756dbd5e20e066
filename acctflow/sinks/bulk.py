"""Bulk index files and search-store options.

``write_bulk_file`` writes index actions as newline-delimited JSON, the bulk format of
search stores: one action line followed by its document line.  ``search_store_options``
builds the options of the public Elasticsearch-Hadoop connector (``format("es")``) for
clusters that have it on the classpath; hosts and credentials are parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_bulk_file(actions: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``action`` and ``body`` columns as bulk NDJSON text files under ``path``.

    The files are compressed with gzip, which search stores take as the content encoding of a bulk request.
    """
    actions.select(F.concat_ws("\n", "action", "body").alias("value")).write.mode(mode).text(path, compression="gzip")


def search_store_options(hosts: str, index: str, username: str | None = None, password: str | None = None,
                         id_field: str = "id", use_ssl: bool = True) -> dict[str, str]:
    """Options for writing documents keyed by ``id_field`` into ``index``."""
    opts = {
        "es.nodes": hosts,
        "es.resource": index,
        "es.mapping.id": id_field,
        "es.write.operation": "upsert",
        "es.net.ssl": str(use_ssl).lower(),
        "es.nodes.wan.only": "true",
    }
    if username is not None:
        opts["es.net.http.auth.user"] = username
    if password is not None:
        opts["es.net.http.auth.pass"] = password
    return opts


def write_to_search_store(docs: DataFrame, options: dict[str, str]) -> None:
    """Upsert documents into a search store through the Elasticsearch-Hadoop connector."""
    docs.write.format("es").options(**options).mode("append").save()
