"""Query plans: the questions asked of trips and zones, as lazy DataFrame plans."""
