"""Empty results for queries that have nothing to work with."""

import logging
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ledgerwood.errors import LedgerwoodError
from ledgerwood.storage.tables import create_small_dataframe

Query = Callable[..., DataFrame]

logger = logging.getLogger(__name__)


def return_empty_on(
    lack: type[LedgerwoodError], schema: str
) -> Callable[[Query], Query]:
    """Let a query warn and return no rows where its job fails for lack of a model or of rows."""

    def decorate(query: Query) -> Query:
        @wraps(query)
        def guarded(spark: SparkSession, *args, **kwargs) -> DataFrame:
            try:
                return query(spark, *args, **kwargs)
            except lack as error:
                logger.warning("%s has no rows: %s", query.__name__, error)
                return create_small_dataframe(spark, schema)

        return guarded

    return decorate
