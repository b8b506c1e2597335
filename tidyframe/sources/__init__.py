"""Reading the layoff tables and writing the tables jobs produce."""
