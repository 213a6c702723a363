"""Jobs built from the operators: imports, reports and store maintenance."""
