"""Jobs that read a folder of landed tables and run the operators end to end."""
