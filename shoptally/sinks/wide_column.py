"""Publish cells from the executors to a live wide-column store."""

import base64
import json
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle this module's clients by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_REQUEST = 500
STORE_URL_SETTING = "spark.shoptally.storeUrl"


class StoreClient(Protocol):
    """Store operations required for publishing. Clients are pickled and sent to every task."""

    def recreate_table(self, table: str, families: Sequence[str]) -> None:
        """Drop the table if it exists, then create an empty one."""

    def put_rows(self, table: str, rows: Sequence[dict]) -> None:
        """Write rows, each with a ``row_key`` and a list of ``cells`` (``family``, ``qualifier``, ``value``)."""

    def delete_cells(self, table: str, rows: Sequence[dict]) -> None:
        """Delete only the specified cells of each row. Missing cells are ignored."""


@dataclass(frozen=True)
class RestGatewayClient:
    """A client for Apache HBase's REST gateway at ``url``."""

    url: str
    timeout_seconds: float = 120

    def recreate_table(self, table: str, families: Sequence[str]) -> None:
        self._delete(table, "schema")
        self._send(
            "PUT",
            table,
            "schema",
            {"name": table, "ColumnSchema": [{"name": name} for name in families]},
        )

    def put_rows(self, table: str, rows: Sequence[dict]) -> None:
        encoded_rows = [
            {
                "key": _encode_base64(row["row_key"]),
                "Cell": [
                    {
                        "column": _encode_base64(
                            f"{cell['family']}:{cell['qualifier']}"
                        ),
                        "$": _encode_base64(cell["value"]),
                    }
                    for cell in row["cells"]
                ],
            }
            for row in rows
        ]
        # The gateway takes the row keys from the body and ignores the one in the path.
        self._send("PUT", table, "batch", {"Row": encoded_rows})

    def delete_cells(self, table: str, rows: Sequence[dict]) -> None:
        for row in rows:
            columns = ",".join(
                quote(f"{cell['family']}:{cell['qualifier']}", safe=":")
                for cell in row["cells"]
            )
            self._delete(table, f"{quote(row['row_key'], safe='')}/{columns}")

    def _delete(self, table: str, resource: str) -> None:
        try:
            self._send("DELETE", table, resource)
        except HTTPError as error:
            if error.code != 404:
                raise

    def _send(
        self, method: str, table: str, resource: str, body: dict | None = None
    ) -> None:
        request = Request(
            f"{self.url.rstrip('/')}/{quote(table, safe=':')}/{resource}",
            data=None if body is None else json.dumps(body).encode(),
            headers={"Content-Type": "application/json", "Accept": "application/json"},
            method=method,
        )
        urlopen(request, timeout=self.timeout_seconds).close()


class DryRunClient:
    """A no-op client for previewing what would be published."""

    def recreate_table(self, table: str, families: Sequence[str]) -> None:
        pass

    def put_rows(self, table: str, rows: Sequence[dict]) -> None:
        pass

    def delete_cells(self, table: str, rows: Sequence[dict]) -> None:
        pass


def create_store_client(spark: SparkSession) -> StoreClient:
    """Create a REST client for ``spark.shoptally.storeUrl``, or a dry-run client if it is unset."""
    url = spark.conf.get(STORE_URL_SETTING, None)
    return RestGatewayClient(url) if url else DryRunClient()


def has_row_key() -> Column:
    """Check that the row key is non-empty, as wide-column stores require."""
    return F.col("row_key") != ""


def delivery_status(client: StoreClient) -> Column:
    """Return each cell's delivery ``status``: ``published``, ``dry_run`` or ``refused``."""
    success_status = "dry_run" if isinstance(client, DryRunClient) else "published"
    return F.when(has_row_key(), success_status).otherwise("refused").alias("status")


def _encode_base64(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def publish_cells(
    cells: DataFrame,
    client: StoreClient,
    table: str,
    families: Sequence[str],
    rows_per_request: int = ROWS_PER_REQUEST,
    recreate: bool = True,
) -> int:
    """Write ``cells`` to ``table`` and return the number of rows written.

    With ``recreate``, the table is dropped and recreated first, so ``cells`` should already be materialized.
    Otherwise the table must exist, and its other cells are preserved. Each row's cells are sent in a single
    put, and task retries are idempotent. Any error fails the call.
    """
    if recreate:
        client.recreate_table(table, families)
    return _send_rows(
        cells,
        ["family", "qualifier", "value"],
        client.put_rows,
        table,
        rows_per_request,
    )


def apply_cell_changes(changes: DataFrame, client: StoreClient, table: str) -> None:
    """Upsert cells with a non-null ``value`` and delete those with a null one. This is idempotent."""
    publish_cells(
        changes.filter(F.isnotnull("value")), client, table, [], recreate=False
    )
    _send_rows(
        changes.filter(F.isnull("value")),
        ["family", "qualifier"],
        client.delete_cells,
        table,
        ROWS_PER_REQUEST,
    )


def _send_rows(
    cells: DataFrame,
    fields: list[str],
    send_fn: Callable[[str, list[dict]], None],
    table: str,
    rows_per_request: int,
) -> int:
    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), rows_per_request):
                send_fn(table, batch.slice(offset, rows_per_request).to_pylist())
            yield pa.record_batch({"sent": [len(batch)]})

    grouped_df = cells.groupBy("row_key").agg(
        F.collect_list(F.struct(*fields)).alias("cells")
    )
    return (
        grouped_df.mapInArrow(send_batches, "sent bigint").agg(F.sum("sent")).first()[0]
        or 0
    )
