"""The jobs and reports, one function per query."""
