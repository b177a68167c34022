"""Call the live market service API from Spark executors."""

import http.client
import itertools
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.schema import CALL_KEY, TABLE_SCHEMAS
from wattloom.sources.stored import StoredTable

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sends (grid id, endpoint, JSON payload); returns (status, body), or (None, None) if no response.
Transport = Callable[..., tuple[int | None, str | None]]

URL_SETTING = "spark.wattloom.service.url"

_FLUSH_CHARACTERS = 8 << 20
_RETRYABLE_STATUSES = (408, 429)


@dataclass(frozen=True)
class HttpTransport:
    """POSTs JSON to `url`, a template with `{endpoint}` and optional `{grid_id}` placeholders."""

    url: str
    timeout_seconds: float = 60.0

    def __call__(
        self, grid_id: int, endpoint: str, payload: dict
    ) -> tuple[int | None, str | None]:
        request = urllib.request.Request(
            self.url.format(grid_id=grid_id, endpoint=endpoint),
            data=json.dumps(payload).encode(),
            headers={"Content-Type": "application/json"},
        )
        try:
            try:
                response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            return None, None


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings with exponential backoff: the delay doubles after each attempt."""

    max_attempts: int = 3
    first_pause_seconds: float = 1.0


def _is_retryable(status: int | None, body: str | None) -> bool:
    if status != 200:
        return status is None or status >= 500 or status in _RETRYABLE_STATUSES
    try:
        return not isinstance(json.loads(body)["Items"], list)
    except (KeyError, TypeError, ValueError):
        return True


def _call_with_retries(
    call: dict, transport: Transport, policy: RetryPolicy
) -> Iterator[dict]:
    payload = {"MetricId": call["metric_id"], "Entity": call["entity_kind"]}
    if call["start_date"] is not None:
        payload.update(StartDate=str(call["start_date"]), EndDate=str(call["end_date"]))
    transport_kwargs = {name: call.pop(name) for name in call.keys() - CALL_KEY}
    for attempt in range(policy.max_attempts):
        if attempt:
            time.sleep(policy.first_pause_seconds * 2 ** (attempt - 1))
        status, body = transport(
            call["grid_id"], call["endpoint"], payload, **transport_kwargs
        )
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        yield {**call, "fetched_at": now, "http_status": status, "body": body}
        if not _is_retryable(status, body):
            return


@dataclass(frozen=True)
class LiveService:
    """A response source that executes each distinct API call and records every attempt in `log`.

    Concurrency is capped at `connections` regardless of cluster size. Results are read back from
    the log, so downstream actions cannot trigger the calls again.

    `per_call` can join extra columns to the deduplicated calls, such as each grid's access key.
    They are passed to the transport as keyword arguments and are not logged.
    """

    transport: Transport
    log: StoredTable
    retries: RetryPolicy = RetryPolicy()
    connections: int = 16
    per_call: Callable[[DataFrame], DataFrame] | None = None

    def __call__(self, calls: DataFrame) -> DataFrame:
        transport = self.transport
        retry_policy = self.retries
        n_tasks = self.connections
        schema = StructType.fromDDL(TABLE_SCHEMAS["api_responses"])
        arrow_schema = to_arrow_schema(schema)
        first_id = self._next_id()

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Interleave ids across partitions so they are unique and increase within each call.
            response_ids = itertools.count(
                first_id + TaskContext.get().partitionId(), n_tasks
            )
            for batch in batches:
                buffer, buffered_chars = [], 0
                for call in batch.to_pylist():
                    if buffered_chars > _FLUSH_CHARACTERS:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_chars = [], 0
                    for response in _call_with_retries(call, transport, retry_policy):
                        buffer.append({"response_id": next(response_ids), **response})
                        buffered_chars += len(response["body"] or "")
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

        calls = calls.select(*CALL_KEY).distinct()
        calls = self.per_call(calls) if self.per_call else calls
        return self.log.append(
            calls.repartition(n_tasks, *CALL_KEY).mapInArrow(fetch, schema)
        )

    def _next_id(self) -> int:
        """Return an id greater than every logged id, so newer attempts take precedence."""
        if not self.log.exists():
            return 1
        return (
            self.log.read().selectExpr("coalesce(max(response_id), 0) + 1").first()[0]
        )
