"""recordweave: keyed-record, table-layout and wide-row jobs written as Spark DataFrame plans.

Modules:

* ``functions`` – column expressions (hashes over UTF-16 units, UTF-8 repair,
  length-prefixed codecs, text-line splitting and field parsing, record lines).
* ``sources`` – readers of landed topic tables, landed text files and table formats.
* ``operators`` – DataFrame-in / DataFrame-out building blocks (routing,
  sequencing, per-key folds, delivery bookkeeping, cells).
* ``streaming`` – Structured Streaming consumers and writers with checkpointed progress.
* ``plans`` – the named jobs, each a function of ``(spark, base_dir)`` that
  reads the input tables under ``base_dir`` and returns a DataFrame.
"""

__version__ = "0.1.0"
