"""Graph analytics on people and the titles they are credited on."""
