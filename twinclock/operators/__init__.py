"""Exchange-agnostic DataFrame operators that Spark lacks, parameterized by keys and columns."""
