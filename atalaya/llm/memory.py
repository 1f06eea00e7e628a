"""Reduce the memory footprint of an application that runs many consecutive jobs."""

import logging

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from atalaya.session import get_unset_defaults

logger = logging.getLogger(__name__)

# Spark defaults to 64 MiB per batch, and the executor and its Python worker buffer several times that amount.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def reduce_memory_usage(spark: SparkSession) -> None:
    """Use small Arrow batches unless the session already sets a size, and release freed memory to the OS.

    Planning and compiling a stage's queries leaves a few hundred megabytes that the driver JVM has freed
    but its allocator retains. The trim is equivalent to ``jcmd System.trim_native_heap``, which older
    JVMs don't support.
    """
    for name, value in get_unset_defaults(spark, _SMALL_BATCH_CONF).items():
        spark.conf.set(name, value)
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    arguments = new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # The MBean server's implementation class isn't public, so call it through its interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    try:
        logger.debug(
            invoke_method.invoke(
                jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
                arguments,
            )
        )
    except Py4JError:
        logger.debug("This JVM can't trim its native heap")
