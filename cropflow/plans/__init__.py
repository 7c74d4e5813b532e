"""Layer jobs, reports, audits and models composed from the operators."""
