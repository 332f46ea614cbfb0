SELECT * FROM client_figures
