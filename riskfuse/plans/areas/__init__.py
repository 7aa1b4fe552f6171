"""Jobs for the polygon layer and spatial joins against its areas."""
