"""Reports and jobs composed from sources and operators, one module per subject."""
