"""Plans: whole jobs over a folder of tables, the staged run and SQL views."""
