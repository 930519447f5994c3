"""inciforge: Spark jobs for curating cosmetic-ingredient registries and supplier catalogues.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), streaming jobs
(``streaming``) and composed jobs that read a folder of Parquet tables (``plans``).
"""

__version__ = "0.1.0"
