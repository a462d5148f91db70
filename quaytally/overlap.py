"""Run the independent steps of a job concurrently.

While one step plans, commits its files or waits for straggler tasks, the others keep the cores busy.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from quaytally.folders import ensure_checkpoint_dir


@contextmanager
def meanwhile(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a step to run in a background thread.

    Concurrent steps must not write to the same table. On exit, waits for all steps to finish, even
    if the `with` block raises, so no write outlives the block. If the block succeeded, any exception
    from a step is then re-raised.
    """
    ensure_checkpoint_dir(spark)
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:

        def submit(step: Callable, *args, **kwargs) -> Future:
            futures.append(
                pool.submit(inheritable_thread_target(spark)(step), *args, **kwargs)
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
