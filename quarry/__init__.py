"""quarry: Spark jobs that turn raw listing, review and chest-image tables into clean
tables, quality profiles, segments, price suggestions and recommendations.

Modules:
    sources    readers and writers (Parquet tables, CSV folders, factor text, binary files)
    functions  Column expressions (lenient number parsing, token sets, seeded hashes)
    operators  DataFrame -> DataFrame building blocks (profiling, indexing, clustering, ...)
    plans      the jobs composed from operators, one function per job
    streaming  Structured Streaming versions of the jobs that consume arriving data
"""

__version__ = "0.1.0"
