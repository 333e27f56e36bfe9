"""DataFrame -> DataFrame operators. None of them collects review rows."""
