SELECT *, salary::DOUBLE AS pay FROM {{silver_employees}} WHERE isfinite(salary)
