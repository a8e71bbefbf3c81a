"""Live generation that waits without holding a task.

After a failed call a request waits two seconds, or an hour if the model's
quota is used up.  Here it waits as keyed state with a timer: the task goes on
with other requests, and a later micro-batch makes the next call.  The state is
part of the query's checkpoint, so waits survive a restart of the service.
"""

from __future__ import annotations

import pickle
import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rougegate.operators import generation as G

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What tells the requests of a stream apart: a requeued question keeps the place of its request.
KEY = ["requeued", "msg_partition", "msg_offset", "retry_count"]
WAITING = "request binary, failures int, wait_ms bigint, started double, last_error string"


def patient_generator(make_responder: Callable[[], G.Responder], max_calls: int = G.DEFAULT_MAX_CALLS,
                      max_tokens: int = 200, quota_wait_ms: int = G.QUOTA_WAIT_MS,
                      backoff_ms: Callable[[int], int] = G.backoff_ms) -> Callable[[DataFrame], DataFrame]:
    """A generator for the streaming worker, by the same policy as ``generation.respond``.

    Each request makes at most one call a micro-batch.  ``llm_latency_ms`` runs
    from the first call to the end of the last.  A query that only drains what
    its topic holds leaves waiting requests to the next start; after a start,
    timers run from the first new request on.
    """
    names = [f.name for f in G.OUTCOME_SCHEMA.fields]

    def generate(requests: DataFrame) -> DataFrame:
        columns = requests.columns
        schema = T.StructType([*requests.schema.fields, *G.OUTCOME_SCHEMA.fields])
        made: list[G.Responder] = []

        def result(request: tuple, *outcome) -> pd.DataFrame:
            return pd.DataFrame([[*request, *outcome]], columns=[*columns, *names], dtype=object)

        def call(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
            if state.hasTimedOut:
                data, failures, wait_ms, started, _ = state.get
                request = pickle.loads(data)
            else:
                request = next(pd.concat(batches).astype(object).itertuples(index=False, name=None))
                failures, wait_ms, started = 0, 0, time.time()
            fields = dict(zip(columns, request))
            if fields.get("_skip"):
                yield result(request, 0, False, None, 0, None, None, None)
                return
            if not made:
                made.append(make_responder())
            try:
                answer = (made[0](fields["question_text"], max_tokens) or "").strip()
            except Exception as error:  # the policy decides; the request is never lost
                failures += 1
                last = "quota" if "quota" in str(error).lower() else "error"
                if failures < max_calls:
                    wait = quota_wait_ms if last == "quota" else backoff_ms(failures)
                    state.update((pickle.dumps(request), failures, wait_ms + wait, started, last))
                    # Spark counts from the start of the micro-batch, not from the failed call
                    behind = max(0, round(time.time() * 1000) - state.getCurrentProcessingTimeMs())
                    state.setTimeoutDuration(behind + wait)
                    return
                yield result(request, failures, False, None, wait_ms, None, None, last)
            else:
                latency = round((time.time() - started) * 1000)
                yield result(request, failures + 1, True, failures, wait_ms, latency, answer, None)
            if state.exists:
                state.remove()

        return requests.groupBy(*KEY).applyInPandasWithState(
            call, schema, WAITING, "append", GroupStateTimeout.ProcessingTimeTimeout)

    return generate
