"""Row-level expressions, written as Spark SQL strings so that they are cheap to compose."""
