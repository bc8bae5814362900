"""Row-level formulas, written as Spark SQL expressions that operators compose."""
