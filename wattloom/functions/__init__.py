"""Column expressions built as Spark SQL strings.

Readings are 24 columns wide and feature rows 15. A SQL string over all of them needs a single JVM
call, whereas the equivalent built from `Column` objects needs hundreds. These functions take and
return SQL strings, so they can be composed and passed to `selectExpr`, `where` or
`sql.to_aliased_columns`.
"""
