"""revspark: product-review analytics on Spark DataFrames.

The library turns raw review and brand dumps into cleaned, de-duplicated review
tables, a product catalogue, title and keyword indexes and keyed review lookup
tables, then answers whole tables of product searches and review lookups and
ranks brands and products.  Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions, so Catalyst plans the work.

Sub-packages:

* ``functions``  column expressions shared by the operators (blank test, review
  order, tokenizer, number parsing, cell keys).
* ``sources``    readers and writers: raw dumps, TSV, JSON exports, posting
  lines, published snapshot tables, keyed upserts.
* ``operators``  the relational operators: cleaning, metrics, indexes, search,
  lookups, estimates and record linkage.
* ``plans``      whole jobs that read the input tables from a folder, run the
  operators and publish their tables.
* ``streaming``  Structured Streaming versions of ingest, de-duplication,
  counts, brand metrics and search.
"""

__version__ = "0.1.0"
