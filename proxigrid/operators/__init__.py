"""DataFrame -> DataFrame operators.  None collects to the driver or loops over devices."""
