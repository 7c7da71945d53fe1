"""Business rules and reports for flights, pickups and fires, built on the operators and shared by jobs and plans."""
