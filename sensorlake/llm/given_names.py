"""Given names by gender and script. Names that are also common words, such as Mark or Rose, are left out."""

LATIN_FEMALE = """
Alice Charlotte Emily Jennifer Jessica Margaret Olivia Patricia Sophie Victoria Abigail Adriana Agnes Alejandra Alexandra Alicia Amanda Amelia
Andrea Angela Angelika Anna Anne Annette Antonia Astrid Audrey Barbara Beatrice Beatriz Birgit Brenda Brigitte Camila Camille Carla Carmen Carolina
Caroline Catherine Cecilia Chantal Christina Christine Claire Clara Claudia Cristina Cynthia Daniela Deborah Diana Dolores Dominique Donna Dorothy Elena
Elisabeth Elizabeth Ella Emma Esther Eva Fatima Fernanda Franziska Francesca Gabriela Geneviève Gisela Giulia Greta Hannah Heather Heidi Heike Helen
Helena Ingrid Irene Isabel Isabella Jacqueline Janet Johanna Josefina Julia Juliette Karen Katharina Katherine Kathleen Kimberly Kristina Laura Lauren
Leonie Linda Lisa Louise Lucia Lucía Luisa Magdalena Manon Marcela Maria María Mariana Marie Marta Martha Martina Mathilde Melanie Melissa Mercedes
Michelle Monica Monika Monique Nancy Natalia Natalie Nathalie Nicole Nora Pamela Paula Petra Pilar Priya Rachel Rebecca Renate Rocío Rosa Ruth Sabine
Samantha Sandra Sara Sarah Sharon Silvia Simone Sofia Sofía Stephanie Susan Susanne Sylvie Teresa Theresa Ursula Valentina Valeria Vanessa Verónica
Véronique Virginia Yolanda Yvonne Zoe
"""
LATIN_MALE = """
Charles David George Henry James Michael Oliver Robert Thomas William Aaron Adam Ahmed Alain Alan Albert Alberto Alejandro Alexander Alfonso Alfred Ali
Andreas Andrew Andrés Anthony Antoine Antonio Arthur Benjamin Bernard Bernd Brandon Brian Carlos Christian Christoph Christopher Claude Craig Cristian
Daniel Dennis Diego Dieter Dirk Donald Douglas Eduardo Edward Emil Enrique Eric Ernesto Ethan Fabian Felipe Felix Fernando Florian Francisco François
Frédéric Friedrich Gabriel Gary Gerard Gerhard Gilles Giovanni Giuseppe Gonzalo Gregory Guillaume Gustavo Günter Hans Harold Heinrich Helmut Henri
Hugo Ignacio Ivan Jacob Jacques Jason Javier Jeffrey Jeremy Jerome Johannes John Jonas Jonathan Jorge Joseph José Joshua Juan Julien Jürgen Karl Keith
Kenneth Kevin Klaus Lars Larry Laurent Leonardo Louis Lucas Luca Luis Lukas Manuel Marcel Marco Marcos Mario Markus Martin Mateo Mathieu Matthew
Matthias Mauricio Maximilian Miguel Mohamed Mohammed Muhammad Nathan Nicholas Nicolas Nicolás Olivier Oscar Otto Pablo Pascal Patrick Paul Pedro Peter
Philip Philippe Pierre Rafael Rainer Ralph Ramón Raymond Ricardo Richard Roberto Rodrigo Roger Roland Ronald Russell Ryan Samuel Santiago Scott Sebastian
Sergio Simon Stefan Stephen Steven Stéphane Thierry Timothy Tobias Ulrich Uwe Vincent Walter Werner Wolfgang Xavier Yves
"""
CYRILLIC_FEMALE = """
Анна Дарья Екатерина Ирина Мария Наталья Ольга Светлана Татьяна Юлия Александра Алина Алиса Алла Анастасия Анжела Антонина Валентина Валерия Варвара
Вероника Виктория Галина Диана Евгения Елена Елизавета Жанна Зинаида Инна Кристина Ксения Лариса Лидия Людмила Маргарита Марина Надежда Нина Оксана
Полина Раиса Тамара Ульяна Яна
"""
CYRILLIC_MALE = """
Александр Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей Юрий Алексей Анатолий Антон Аркадий Артём Борис Вадим Валентин Валерий Василий
Виктор Виталий Владислав Вячеслав Геннадий Георгий Григорий Денис Евгений Егор Игорь Илья Кирилл Константин Леонид Максим Матвей Никита Олег Пётр
Роман Руслан Станислав Степан Тимур Фёдор Ярослав
"""

#: A name's surrogate is of the same list.
NAMES = tuple(tuple(names.split()) for names in (LATIN_FEMALE, LATIN_MALE, CYRILLIC_FEMALE, CYRILLIC_MALE))
