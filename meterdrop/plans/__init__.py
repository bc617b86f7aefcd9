"""Jobs: the operators wired to the drop tables, one function per report."""
