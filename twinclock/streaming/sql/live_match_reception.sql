SELECT * FROM match_reception
